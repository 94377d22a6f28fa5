-- One lemma per (word, pos): the shortest, ties to the first in code-point order.
SELECT word, pos,
       arg_min(lemma, (length(lemma), lemma)) AS lemma,
       count(DISTINCT lemma)::INTEGER AS candidates
FROM lemma_lexicon
GROUP BY word, pos
