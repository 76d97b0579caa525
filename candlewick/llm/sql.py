"""DuckDB reference SQL for two of the corpus queries, used by tests to verify their results."""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND len(a.vector) = len(b.vector)
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reachable
GROUP BY vec_id
"""

DOCUMENT_QUALITY = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM repeated, range(3) steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 4 * n_symbols > n_words OR 20 * n_dup_lines > n_words
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS size, count_if(failed) AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(failures / size) AS mean, avg(1 / size) AS sampling,
           (var_pop(failures / size) / (mean * (1 - mean)) - sampling) / (1 - sampling) AS alike,
           CASE WHEN mean IN (0, 1) OR sampling = 1 THEN 2
                WHEN alike > 0 THEN greatest(least(1 / alike - 1, avg(size)), 2)
                ELSE greatest(avg(size), 2) END AS strength
    FROM hosts
), rates AS (
    SELECT source, (failures + mean * strength) / (size + strength) AS host_failure_rate
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       host_failure_rate, NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept
FROM measured LEFT JOIN rates USING (source)
"""
