-- Continues corpus_outcomes.sql: relation instances, slot observations, the
-- three marginal totals, additive and PMI weights, side features and side
-- totals, as plain DuckDB SQL.
,
instances AS (
    SELECT line_id, path, slot_x, x, slot_y, y, n FROM outcomes WHERE reason IS NULL
),
observations AS (
    SELECT line_id, 'X' AS role, path, slot_x AS slot, x AS word, x, y, n FROM instances
    UNION ALL
    SELECT line_id, 'Y' AS role, path, slot_y AS slot, y AS word, x, y, n FROM instances
),
slot_sums AS (
    SELECT slot, CAST(sum(n) AS BIGINT) AS n_slot FROM observations GROUP BY slot
),
collapsed AS (
    SELECT DISTINCT path, slot, word, n, x, y FROM observations
),
path_slot_sums AS (
    SELECT path, slot, CAST(sum(n) AS BIGINT) AS n_path_slot FROM collapsed GROUP BY path, slot
),
slot_word_sums AS (
    SELECT slot, word, CAST(sum(n) AS BIGINT) AS n_slot_word FROM collapsed GROUP BY slot, word
),
counted AS (
    SELECT c.path, c.slot, c.word, c.n, c.x, c.y, s.n_slot, ps.n_path_slot, sw.n_slot_word
    FROM collapsed c
    JOIN slot_sums s ON s.slot = c.slot
    JOIN path_slot_sums ps ON ps.path = c.path AND ps.slot = c.slot
    JOIN slot_word_sums sw ON sw.slot = c.slot AND sw.word = c.word
),
record_weighted AS (
    SELECT path, slot, word, n, x, y,
           ln((CAST(n AS DOUBLE) + CAST(n_slot AS DOUBLE)) / (CAST(n_path_slot AS DOUBLE) + CAST(n_slot_word AS DOUBLE))) AS weight
    FROM counted
),
triples AS (
    SELECT path, slot, word, max(weight) AS weight FROM record_weighted GROUP BY path, slot, word
),
sided AS (
    SELECT path, slot, word, weight, CASE WHEN starts_with(slot, 'N') THEN 'X' ELSE 'Y' END AS side FROM triples
),
features AS (
    SELECT path, side, word, max(weight) AS weight FROM sided GROUP BY path, side, word
),
pmi_triples AS (
    SELECT path, role AS side, word, sum(n) AS n_prw FROM observations GROUP BY path, role, word
),
pmi_features AS (
    SELECT t.path, t.side, t.word,
           greatest(0.0, coalesce(ln((CAST(t.n_prw AS DOUBLE) * CAST(r.n_r AS DOUBLE))
                                     / (CAST(p.n_pr AS DOUBLE) * CAST(w.n_rw AS DOUBLE))), 0.0)) AS weight
    FROM pmi_triples t
    JOIN (SELECT path, side, sum(n_prw) AS n_pr FROM pmi_triples GROUP BY path, side) p ON p.path = t.path AND p.side = t.side
    JOIN (SELECT side, word, sum(n_prw) AS n_rw FROM pmi_triples GROUP BY side, word) w ON w.side = t.side AND w.word = t.word
    JOIN (SELECT side, sum(n_prw) AS n_r FROM pmi_triples GROUP BY side) r ON r.side = t.side
),
totals AS (
    SELECT path, coalesce(sum(weight) FILTER (WHERE side = 'X'), 0.0) AS total_x,
           coalesce(sum(weight) FILTER (WHERE side = 'Y'), 0.0) AS total_y
    FROM features GROUP BY path
)
