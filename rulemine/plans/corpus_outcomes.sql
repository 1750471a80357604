-- Per distinct corpus line: parse, argument positions, head walks, reject
-- reason and, for accepted lines, path template, slot labels and fillers.
-- Plain DuckDB SQL over the fragment_lines table, written independently of
-- the Spark expressions so the two can be compared.  The CTEs end in
-- `outcomes`; a query appends its own final SELECT.
WITH RECURSIVE
lines AS (
    SELECT line_id, any_value(shard) AS shard, any_value(ingested_at) AS ingested_at, any_value(value) AS value
    FROM fragment_lines GROUP BY line_id
),
fields AS (
    SELECT line_id, shard, ingested_at, value,
           string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, chr(9)) AS f
    FROM lines
),
pieces AS (
    SELECT line_id, shard, ingested_at, value, len(f) AS nf, f[1] AS head_word,
           CASE WHEN len(f) >= 2 THEN list_transform(string_split(regexp_replace(f[2], '\s+$', ''), ' '), lambda t: string_split(t, '/')) END AS parts,
           CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS n
    FROM fields
),
typed AS (
    SELECT line_id, shard, ingested_at, value, head_word, n,
           list_transform(parts, lambda p: {'word': p[1], 'pos': p[2], 'dep': p[3],
               'head': CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END}) AS tokens,
           (nf < 3 OR n IS NULL OR coalesce(len(list_filter(parts, lambda p: len(p) < 4)) > 0, true)) AS malformed
    FROM pieces
),
corpus AS (
    SELECT * FROM typed
),
located AS (
    SELECT *,
           CAST(nullif(list_position(list_transform(tokens, lambda t: coalesce(t.head = 0, false)), true), 0) AS INTEGER) AS root_pos,
           CAST(nullif(list_position(list_transform(tokens, lambda t: coalesce(t.head <> 0, true) AND coalesce(contains(t.dep, 'subj'), false)), true), 0) AS INTEGER) AS subj_pos,
           CAST(nullif(list_position(list_transform(tokens, lambda t: coalesce(t.head <> 0, true) AND coalesce(contains(t.dep, 'obj'), false)), true), 0) AS INTEGER) AS obj_pos
    FROM corpus WHERE NOT malformed
),
walk(line_id, arg, step, pos, up, size) AS (
    SELECT line_id, 'S', 0, subj_pos, tokens[subj_pos].head, len(tokens) FROM located WHERE subj_pos IS NOT NULL
    UNION ALL
    SELECT line_id, 'O', 0, obj_pos, tokens[obj_pos].head, len(tokens) FROM located WHERE obj_pos IS NOT NULL
    UNION ALL
    SELECT w.line_id, w.arg, w.step + 1, w.up, l.tokens[w.up].head, w.size
    FROM walk w JOIN located l ON l.line_id = w.line_id
    WHERE w.up BETWEEN 1 AND w.size AND w.step < w.size AND (w.step = 0 OR l.tokens[w.pos].head <> 0)
),
walks AS (
    SELECT line_id, arg, list(pos ORDER BY step) AS chain,
           bool_or(step > 0 AND up = 0) AS reached
    FROM walk GROUP BY line_id, arg
),
walked AS (
    SELECT l.*, s.chain AS subj_walk, o.chain AS obj_walk,
           coalesce(s.reached AND o.reached, false) AS walk_ok
    FROM located l
    LEFT JOIN walks s ON s.line_id = l.line_id AND s.arg = 'S'
    LEFT JOIN walks o ON o.line_id = l.line_id AND o.arg = 'O'
),
judged AS (
    SELECT *,
        CASE
            WHEN head_word IN ('am', 'is', 'are', 'were', 'be', 'been', 'have', 'has', 'had', 'do', 'does', 'did') THEN 'auxiliary_head'
            WHEN NOT coalesce(regexp_matches(head_word, '^[a-z]'), false) THEN 'head_not_letter'
            WHEN root_pos IS NULL OR NOT starts_with(tokens[root_pos].pos, 'VB') THEN 'root_not_verb'
            WHEN len(list_filter(tokens, lambda t: starts_with(t.pos, 'NN') OR starts_with(t.pos, 'PRP'))) < 2 THEN 'too_few_nouns'
            WHEN subj_pos IS NULL OR obj_pos IS NULL THEN 'no_subject_or_object'
            WHEN len(list_filter(tokens, lambda t: regexp_matches(t.word, '[-:,@!]'))) > 0 THEN 'reserved_character'
            WHEN NOT walk_ok THEN 'broken_chain'
            WHEN len(list_filter(obj_walk[2:], lambda p: lower(tokens[p].word) = lower(tokens[subj_pos].word)
                                                   AND tokens[p].pos = tokens[subj_pos].pos)) > 0 THEN 'object_under_subject'
            WHEN upper(tokens[subj_pos].pos) IN ('IN', 'TO') OR upper(tokens[obj_pos].pos) IN ('IN', 'TO') THEN 'preposition_filler'
        END AS reason
    FROM walked
),
chained AS (
    SELECT *,
        CASE WHEN walk_ok THEN list_filter(subj_walk[1:len(subj_walk) - 1], lambda p, i: i = 1 OR (
            tokens[p].pos IN ('IN', 'TO', 'JJ', 'JJR', 'JJS', 'NN', 'NNS', 'NNP', 'NNPS', 'PRP', 'PRP$', 'RB', 'RBR', 'RBS', 'VB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ', 'WRB')
            AND tokens[subj_walk[i - 1]].pos IN ('IN', 'TO', 'JJ', 'JJR', 'JJS', 'NN', 'NNS', 'NNP', 'NNPS', 'PRP', 'PRP$', 'RB', 'RBR', 'RBS', 'VB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ', 'WRB'))) END AS subj_chain,
        CASE WHEN walk_ok THEN list_filter(obj_walk[1:len(obj_walk) - 1], lambda p, i: i = 1 OR (
            tokens[p].pos IN ('IN', 'TO', 'JJ', 'JJR', 'JJS', 'NN', 'NNS', 'NNP', 'NNPS', 'PRP', 'PRP$', 'RB', 'RBR', 'RBS', 'VB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ', 'WRB')
            AND tokens[obj_walk[i - 1]].pos IN ('IN', 'TO', 'JJ', 'JJR', 'JJS', 'NN', 'NNS', 'NNP', 'NNPS', 'PRP', 'PRP$', 'RB', 'RBR', 'RBS', 'VB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ', 'WRB'))) END AS obj_chain
    FROM judged
),
oriented AS (
    -- L and R: the pruned chains read from the root outwards.
    SELECT *, list_reverse(subj_chain) AS l, list_reverse(obj_chain) AS r,
           list_position(list_transform(list_reverse(obj_chain), lambda p: upper(tokens[p].pos) IN ('IN', 'TO')), true) AS j
    FROM chained
),
accepted AS (
    SELECT line_id,
        array_to_string(list_concat(['X'],
            list_transform(list_filter(subj_chain, lambda p: upper(tokens[p].pos) IN ('IN', 'TO')), lambda p: tokens[p].word),
            [tokens[root_pos].word],
            list_transform(list_filter(r, lambda p: upper(tokens[p].pos) IN ('IN', 'TO')), lambda p: tokens[p].word),
            ['Y']), ' ') AS path,
        CASE WHEN upper(tokens[l[1]].pos) IN ('IN', 'TO')
             THEN (CASE WHEN starts_with(tokens[l[2]].pos, 'VB') THEN 'V' WHEN starts_with(tokens[l[2]].pos, 'JJ') THEN 'AJ' WHEN starts_with(tokens[l[2]].pos, 'RB') THEN 'AD' ELSE 'N' END) || '::' || tokens[l[1]].word || ':V'
             ELSE (CASE WHEN starts_with(tokens[l[1]].pos, 'VB') THEN 'V' WHEN starts_with(tokens[l[1]].pos, 'JJ') THEN 'AJ' WHEN starts_with(tokens[l[1]].pos, 'RB') THEN 'AD' ELSE 'N' END) || ':' || tokens[l[1]].dep || ':V' END AS slot_x,
        tokens[subj_pos].word AS x,
        CASE WHEN coalesce(j, 0) = 0 THEN 'V:' || tokens[r[1]].dep || ':' || (CASE WHEN starts_with(tokens[r[1]].pos, 'VB') THEN 'V' WHEN starts_with(tokens[r[1]].pos, 'JJ') THEN 'AJ' WHEN starts_with(tokens[r[1]].pos, 'RB') THEN 'AD' ELSE 'N' END)
             WHEN j = 1 THEN 'V::' || tokens[r[1]].word || ':' || (CASE WHEN starts_with(tokens[r[2]].pos, 'VB') THEN 'V' WHEN starts_with(tokens[r[2]].pos, 'JJ') THEN 'AJ' WHEN starts_with(tokens[r[2]].pos, 'RB') THEN 'AD' ELSE 'N' END)
             ELSE 'V:' || tokens[r[1]].dep || ':' || (CASE WHEN starts_with(tokens[r[1]].pos, 'VB') THEN 'V' WHEN starts_with(tokens[r[1]].pos, 'JJ') THEN 'AJ' WHEN starts_with(tokens[r[1]].pos, 'RB') THEN 'AD' ELSE 'N' END)
                  || (CASE WHEN starts_with(tokens[r[j - 1]].pos, 'VB') THEN 'V' WHEN starts_with(tokens[r[j - 1]].pos, 'JJ') THEN 'AJ' WHEN starts_with(tokens[r[j - 1]].pos, 'RB') THEN 'AD' ELSE 'N' END) || '::' || tokens[r[j]].word || ':' || (CASE WHEN starts_with(tokens[r[j + 1]].pos, 'VB') THEN 'V' WHEN starts_with(tokens[r[j + 1]].pos, 'JJ') THEN 'AJ' WHEN starts_with(tokens[r[j + 1]].pos, 'RB') THEN 'AD' ELSE 'N' END) END AS slot_y,
        tokens[obj_pos].word AS y
    FROM oriented WHERE reason IS NULL
),
outcomes AS (
    SELECT t.line_id, t.shard, t.ingested_at, t.value, t.head_word, t.tokens, t.n, t.malformed,
           CASE WHEN t.malformed THEN 'malformed' ELSE c.reason END AS reason,
           c.root_pos, c.subj_pos, c.obj_pos, c.subj_chain, c.obj_chain, c.walk_ok, c.obj_walk,
           a.path, a.slot_x, a.x, a.slot_y, a.y
    FROM corpus t
    LEFT JOIN chained c ON c.line_id = t.line_id
    LEFT JOIN accepted a ON a.line_id = t.line_id
)
