WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ngrams AS (
    SELECT *, lag(word) OVER by_place || ' ' || word AS pair,
        lag(word, 2) OVER by_place || ' ' || lag(word) OVER by_place || ' ' || word AS triple
    FROM placed WINDOW by_place AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
        count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS words,
        count(pair) OVER (PARTITION BY pair) - count(pair) OVER (PARTITION BY pair, doc_id) AS pairs,
        count(triple) OVER (PARTITION BY triple) - count(triple) OVER (PARTITION BY triple, doc_id) AS triples
    FROM ngrams
),
scored AS (
    SELECT doc_id, words, least(place, 3) - sign(words) - sign(pairs) - sign(triples) AS steps_back,
        CASE WHEN triples > 0 THEN triples / lag(pairs) OVER by_place
            WHEN pairs > 0 THEN pairs / lag(words) OVER by_place
            ELSE greatest(words, 1) / total END AS share
    FROM elsewhere WINDOW by_place AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(share) AS n_words, count(*) FILTER (words = 0) AS n_unknown,
    count(*) FILTER (steps_back > 0) AS n_backed_off,
    coalesce(sum(log10(share * pow(0.4, steps_back))), 0) AS log10_score,
    pow(10, -avg(log10(share * pow(0.4, steps_back)))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
