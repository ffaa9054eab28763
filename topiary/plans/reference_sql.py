"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant runs over the input tables registered as views under their own names and returns
the same rows as the Spark job of the same name. They are independent statements of the rules -
DuckDB's RE2 regular expressions, window functions and list functions - and the test-suite compares
them with the jobs. ``[ \\t\\n\\x0B\\f\\r]`` spells out ASCII white space, which is what Java's ``\\s``
matches and RE2's ``\\s`` does not quite (it lacks the vertical tab).
"""

_WS = r"[ \t\n\x0B\f\r]"

STRIP_NUMBERS = rf"""
SELECT doc_id, regexp_replace(text, '[0-9]+([.,][0-9]+)*{_WS}*', '', 'g') AS text
FROM documents
"""

LOWERCASE_TEXT = """
SELECT doc_id, lower(text) AS text
FROM documents
"""

SPLIT_WHITESPACE = rf"""
SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '{_WS}+'), lambda w: w <> '') AS words
FROM documents
"""

_STOP_SET = rf"""
stop AS (
    SELECT DISTINCT lower(regexp_replace(word, '^{_WS}+|{_WS}+$', '', 'g')) AS w
    FROM stop_words
)"""

REMOVE_STOP_WORDS = rf"""
WITH {_STOP_SET},
words AS (
    SELECT doc_id, text, list_filter(regexp_split_to_array(lower(text), '{_WS}+'), lambda w: w <> '') AS ws
    FROM documents
),
exploded AS (
    SELECT doc_id, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos FROM words
),
kept AS (
    SELECT doc_id, list(w ORDER BY pos) AS filtered
    FROM exploded
    WHERE w NOT IN (SELECT w FROM stop WHERE w <> '')
    GROUP BY doc_id
)
SELECT words.doc_id,
       CASE WHEN words.text IS NULL THEN NULL
            ELSE coalesce(kept.filtered, CAST([] AS VARCHAR[])) END AS filtered
FROM words LEFT JOIN kept USING (doc_id)
"""

SPLIT_AND_FILTER_WORDS = rf"""
WITH {_STOP_SET},
words AS (
    SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '{_WS}+'), lambda w: w <> '') AS ws
    FROM documents
    WHERE text IS NOT NULL
),
exploded AS (
    SELECT doc_id, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos FROM words
),
kept AS (
    SELECT doc_id, list(w ORDER BY pos) AS filtered
    FROM exploded
    WHERE w NOT IN (SELECT w FROM stop WHERE w <> '')
    GROUP BY doc_id
)
SELECT words.doc_id, words.ws AS words, coalesce(kept.filtered, CAST([] AS VARCHAR[])) AS filtered
FROM words LEFT JOIN kept USING (doc_id)
"""

NORMALIZE_STOP_WORDS = rf"""
SELECT lower(regexp_replace(word, '^{_WS}+|{_WS}+$', '', 'g')) AS word,
       list_sort(list_distinct(list(source))) AS sources,
       coalesce(list_sort(list_distinct(list(lang) FILTER (WHERE lang IS NOT NULL))), CAST([] AS VARCHAR[])) AS langs
FROM stop_words
GROUP BY 1
HAVING lower(regexp_replace(word, '^{_WS}+|{_WS}+$', '', 'g')) <> ''
"""

COUNT_DOCUMENTS = """
SELECT count(*) AS corpus_size FROM documents WHERE text IS NOT NULL
"""

ASSIGN_DOC_INDEX = """
SELECT doc_id, CAST(row_number() OVER (ORDER BY doc_id) - 1 AS BIGINT) AS doc_index
FROM documents
WHERE text IS NOT NULL
"""

_ARTICLES = """
articles AS (
    SELECT DISTINCT ON (id)
           id AS doc_id, title, ns, redirect,
           revision[-1].id AS rev_id, revision[-1].text AS text, revision[-1]."timestamp" AS updated_ts
    FROM wiki_pages
    ORDER BY id
)"""

_REDIRECT = rf"'^{_WS}*(?i:#redirect){_WS}*:?{_WS}*\[\['"

SELECT_ARTICLES = f"""
WITH {_ARTICLES}
SELECT doc_id, title, ns, rev_id, text FROM articles
"""

DROP_NULL_TEXT = f"""
WITH {_ARTICLES}
SELECT doc_id, title, text FROM articles WHERE text IS NOT NULL
"""

DROP_REDIRECTS = f"""
WITH {_ARTICLES}
SELECT doc_id, title, text FROM articles
WHERE text IS NOT NULL AND NOT regexp_matches(text, {_REDIRECT})
"""

REDIRECT_TARGETS = rf"""
WITH {_ARTICLES}
SELECT doc_id, title,
       CASE WHEN regexp_matches(text, '(?s)^{_WS}*(?i:#redirect){_WS}*:?{_WS}*\[\[.*\]\]')
            THEN regexp_replace(
                     regexp_extract(text, '^{_WS}*(?i:#redirect){_WS}*:?{_WS}*\[\[([^\]|#]*)', 1),
                     '^{_WS}+|{_WS}+$', '', 'g')
       END AS target,
       redirect._title AS marked_target
FROM articles
WHERE regexp_matches(text, {_REDIRECT})
"""

REDIRECT_RESOLUTION = rf"""
WITH RECURSIVE pages AS (
    SELECT id AS doc_id, any_value(title) AS title, any_value(revision[-1].text) AS text FROM moved_pages GROUP BY id
),
redirects AS (
    SELECT doc_id, title,
           CASE WHEN regexp_matches(text, '(?s)^{_WS}*(?i:#redirect){_WS}*:?{_WS}*\[\[.*\]\]')
                THEN regexp_replace(
                         regexp_extract(text, '^{_WS}*(?i:#redirect){_WS}*:?{_WS}*\[\[([^\]|#]*)', 1),
                         '^{_WS}+|{_WS}+$', '', 'g')
           END AS target
    FROM pages
    WHERE regexp_matches(text, {_REDIRECT})
),
named AS (SELECT title, min(doc_id) AS next FROM pages GROUP BY title),
step AS (
    SELECT r.doc_id, r.title, r.target, n.next, n.next IN (SELECT doc_id FROM redirects) AS goes_on
    FROM redirects r LEFT JOIN named n ON n.title = r.target
),
-- Twice as many hops as there are redirects: the second half of an endless walk covers its whole cycle.
walk AS (
    SELECT doc_id, target, next, coalesce(goes_on, false) AS goes_on, 1 AS hops FROM step
    UNION ALL
    SELECT w.doc_id, s.target, s.next, coalesce(s.goes_on, false), w.hops + 1
    FROM walk w JOIN step s ON w.next = s.doc_id
    WHERE w.goes_on AND w.hops < 2 * (SELECT count(*) FROM redirects)
),
ends AS (SELECT * FROM walk WHERE NOT goes_on),
cycles AS (
    SELECT doc_id, min(next) AS cycle_id FROM walk
    WHERE hops > (SELECT count(*) FROM redirects) AND goes_on GROUP BY doc_id
)
SELECT r.doc_id, r.title,
       CASE WHEN e.doc_id IS NULL THEN 'cycle' WHEN e.next IS NULL THEN 'missing' ELSE 'resolved' END AS outcome,
       e.next AS final_id, e.target AS final_title,
       CASE WHEN e.next IS NOT NULL THEN CAST(e.hops AS INTEGER) END AS hops,
       CASE WHEN e.doc_id IS NULL THEN c.cycle_id END AS cycle_id
FROM redirects r LEFT JOIN ends e USING (doc_id) LEFT JOIN cycles c USING (doc_id)
"""

_DISTINCT_REVISIONS = """
revisions AS (
    SELECT DISTINCT ON (rev_id) rev_id, page_id, title, ns, rev_ts, text
    FROM page_revisions
    ORDER BY rev_id
)"""

LATEST_REVISION_PER_PAGE = f"""
WITH {_DISTINCT_REVISIONS},
counts AS (SELECT page_id, count(*) AS revision_count FROM revisions GROUP BY page_id)
SELECT DISTINCT ON (r.page_id)
       r.page_id, r.rev_id, r.title, r.ns, r.rev_ts, r.text, c.revision_count
FROM revisions r JOIN counts c USING (page_id)
ORDER BY r.page_id, r.rev_id DESC
"""

REVISION_SNAPSHOT_AS_OF = f"""
WITH {_DISTINCT_REVISIONS}
SELECT DISTINCT ON (page_id) page_id, rev_id, title, ns, rev_ts, text
FROM revisions
WHERE rev_ts < TIMESTAMPTZ '2020-01-01 00:00:00+00'
ORDER BY page_id, rev_id DESC
"""

UPSERT_PAGE_EDITS = f"""
WITH {_ARTICLES},
winners AS (
    SELECT DISTINCT ON (page_id) *
    FROM page_edits
    ORDER BY page_id, edit_ts DESC, edit_id DESC
)
SELECT coalesce(w.page_id, a.doc_id) AS page_id,
       CASE WHEN w.page_id IS NULL THEN a.title ELSE w.title END AS title,
       CASE WHEN w.page_id IS NULL THEN a.ns ELSE w.ns END AS ns,
       CASE WHEN w.page_id IS NULL THEN a.rev_id ELSE w.rev_id END AS rev_id,
       CASE WHEN w.page_id IS NULL THEN a.text ELSE w.text END AS text,
       CASE WHEN w.page_id IS NULL THEN a.updated_ts ELSE w.edit_ts END AS updated_ts
FROM articles a FULL OUTER JOIN winners w ON a.doc_id = w.page_id
WHERE w.page_id IS NULL OR w.op <> 'delete'
"""
