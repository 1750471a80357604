"""Plain SQL statements of what the jobs compute, for checking them.

The ``.sql`` files beside this module state the corpus pipeline in DuckDB
SQL, written independently of the Spark expressions: ``corpus_outcomes``
(parse, walks, reject reasons, paths), ``corpus_weights`` (observations,
marginals, weights, features) and ``listed_pair_scores`` (pair lists and
scores).  Each file continues the ``WITH`` clause of the one before, and a
query's statement is the chain it needs followed by its own ``SELECT``.
Tests run these statements over the same Parquet tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def chain(*names: str) -> str:
    """The named ``.sql`` chain files, concatenated in order."""
    return "\n".join((_HERE / f"{name}.sql").read_text() for name in names) + "\n"


CORPUS = chain("corpus_outcomes")
WEIGHTS = chain("corpus_weights")
PAIRS = chain("listed_pair_scores")

# The step that feeds extraction; the lemmatized statements swap it.
_CORPUS_STEP = """corpus AS (
    SELECT * FROM typed
),"""

_LEMMATIZED_STEP = """lemmas AS (
    SELECT form, min(lemma) AS lemma FROM lexicon GROUP BY form HAVING count(DISTINCT lemma) = 1
),
rooted AS (
    SELECT *, CAST(nullif(list_position(list_transform(tokens, lambda t: coalesce(t.head = 0, false)), true), 0) AS INTEGER) AS first_root
    FROM typed
),
corpus AS (
    SELECT r.line_id, r.shard, r.ingested_at, r.value,
           coalesce(h.lemma, r.head_word) AS head_word, r.n,
           list_transform(r.tokens, lambda t, i: CASE WHEN i = r.first_root AND w.lemma IS NOT NULL
               THEN {'word': w.lemma, 'pos': t.pos, 'dep': t.dep, 'head': t.head} ELSE t END) AS tokens,
           r.malformed
    FROM rooted r
    LEFT JOIN lemmas h ON h.form = r.head_word
    LEFT JOIN lemmas w ON w.form = r.tokens[r.first_root].word
),"""


def lemmatized(statement: str) -> str:
    """The same statement over the corpus with head word and root verb lemmatized."""
    assert _CORPUS_STEP in statement
    return statement.replace(_CORPUS_STEP, _LEMMATIZED_STEP)


# The step that reads delivered lines; the re-issued corpus swaps it.
_LINES_STEP = """lines AS (
    SELECT line_id, any_value(shard) AS shard, any_value(ingested_at) AS ingested_at, any_value(value) AS value
    FROM fragment_lines GROUP BY line_id
),"""

_CURRENT_LINES_STEP = """lines AS (
    SELECT 2 * line_id AS line_id, any_value(shard) AS shard, any_value(ingested_at) AS ingested_at, any_value(value) AS value
    FROM fragment_lines WHERE shard NOT IN (SELECT shard FROM fragment_revisions) GROUP BY line_id
    UNION ALL
    SELECT 2 * line_id + 1, any_value(shard), any_value(ingested_at), any_value(value)
    FROM fragment_revisions
    WHERE (shard, revision) IN (SELECT (shard, max(revision)) FROM fragment_revisions GROUP BY shard)
    GROUP BY line_id
),"""


def revised(statement: str) -> str:
    """The same statement over the current corpus, with re-issued files in place of earlier ones."""
    assert _LINES_STEP in statement
    return statement.replace(_LINES_STEP, _CURRENT_LINES_STEP)
