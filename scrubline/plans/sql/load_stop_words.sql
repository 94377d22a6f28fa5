-- Stop words trimmed of white space at both ends; NULL, empty and blank entries dropped.
SELECT DISTINCT w AS word
FROM (
  SELECT regexp_replace(word,
           '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g') AS w
  FROM stop_words
)
WHERE w IS NOT NULL AND w <> ''
