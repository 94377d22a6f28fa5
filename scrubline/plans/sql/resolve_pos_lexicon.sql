-- One tag per word form: largest freq, ties to the first tag in code-point order.
SELECT word,
       arg_min(tag, (-freq, tag)) AS tag,
       count(DISTINCT tag)::INTEGER AS candidates
FROM pos_lexicon
GROUP BY word
