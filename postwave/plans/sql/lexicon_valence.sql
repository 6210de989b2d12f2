-- Summed word-list valence and matches over the words and word pairs of each whole text.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
), w AS (
  SELECT status_id, regexp_extract_all(lower(text), '[\p{L}''-]+') AS words FROM s
), t AS (
  SELECT status_id, unnest(list_concat(words, list_transform(range(1, len(words)),
                                                             lambda i: words[i] || ' ' || words[i + 1]))) AS term
  FROM w WHERE words IS NOT NULL
), m AS (
  SELECT t.status_id, sum(l.valence) AS valence, count(*) AS matched
  FROM t JOIN lexicon l ON l.word = t.term GROUP BY 1
)
SELECT s.status_id, CAST(coalesce(m.valence, 0) AS INTEGER) AS valence,
       CAST(coalesce(m.matched, 0) AS INTEGER) AS matched
FROM s LEFT JOIN m USING (status_id)
