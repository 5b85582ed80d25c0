"""SQL statement of how the sources of a language differ in their terms."""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents),
terms AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM terms GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT g.lang, g.source, k.term, k.n AS lang_n, count(t.doc) AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN terms t ON t.lang = g.lang AND t.source = g.source AND t.term = k.term
  GROUP BY ALL),
shares AS (
  SELECT c.lang, source, term, n, 1 + 1000000000::HUGEINT * (lang_n + 1) // (total + v) AS usual,
    1 + 1000000000::HUGEINT * (n + 1) // ((sum(n) OVER (PARTITION BY c.lang, source))::HUGEINT + v) AS p
  FROM counts c JOIN langs USING (lang)),
found AS (
  SELECT g.lang, g.source, 'pair' AS part, h.source AS item, coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) AS value
  FROM groups g JOIN groups h ON g.lang = h.lang AND g.source <> h.source
  LEFT JOIN shares a ON a.lang = g.lang AND a.source = g.source
  LEFT JOIN shares b ON b.lang = h.lang AND b.source = h.source AND b.term = a.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (p - usual) * (p - usual) // usual FROM shares WHERE n > 0 AND p > usual)
SELECT lang, source, part, item, value::BIGINT AS value,
  (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
