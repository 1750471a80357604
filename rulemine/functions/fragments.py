"""Column expressions over one corpus line and its token array.

Everything here is a built-in Spark expression (string functions and
higher-order array functions), so a corpus line is parsed, walked and
labelled inside the JVM, row by row, with no shuffle and no Python worker.
Positions are 1-based, as in the fragments themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("dep", T.StringType()),
        T.StructField("head", T.IntegerType()),
    ]
)
TOKENS = T.ArrayType(TOKEN)

# Head words of auxiliary verb forms that never start a relation line.
# "was" and "being" are deliberately absent.
AUXILIARY_HEADS = ["am", "is", "are", "were", "be", "been", "have", "has", "had", "do", "does", "did"]

# Part-of-speech tags a link of a relation path may carry; a chain node is
# kept only when it and the node below it both carry one of these.
PATH_TAGS = [
    "IN", "TO", "JJ", "JJR", "JJS", "NN", "NNS", "NNP", "NNPS", "PRP", "PRP$",
    "RB", "RBR", "RBS", "VB", "VBD", "VBG", "VBN", "VBP", "VBZ", "WRB",
]

# Tags of preposition nodes, which give their word to the path template.
PREP_TAGS = ["IN", "TO"]

# Characters that disqualify a line when any word contains one of them.
RESERVED_WORD_PATTERN = "[-:,@!]"

_DIGITS = "^[0-9]+$"


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from inlining expensive columns into later filters.

    Catalyst pushes a filter below the projection that computes the columns it
    reads, copying the whole parse or tree walk into the filter.  A one-row
    generator is opaque to that rewrite, so everything above it reads the
    computed columns instead of recomputing them.  It costs one struct per row
    and no shuffle.
    """
    return df.selectExpr("inline(array(struct(*)))")


def strip_one_cr(value: Column) -> Column:
    """Drop one trailing carriage return, if present (no regex over the line)."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def line_fields(value: Column) -> Column:
    """The tab-separated fields of a raw corpus line, empty ones kept.

    Only the first three are split off; the year fields stay in one remainder,
    which keeps long lines cheap.
    """
    return F.split(strip_one_cr(value), "\t", 4)


def token_pieces(fragment: Column) -> Column:
    """The '/'-separated pieces of every token of a fragment.

    The fragment loses trailing white space and splits on single spaces.
    """
    trimmed = F.rtrim(fragment, F.lit(" \t\n\x0b\f\r"))
    return F.transform(F.split(trimmed, " ", -1), lambda token: F.split(token, "/", -1))


def typed_tokens(pieces: Column) -> Column:
    """Word, pos, dep and head of every token; head is an int only when its piece is all digits."""
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.get(p, 0).alias("word"),
            F.get(p, 1).alias("pos"),
            F.get(p, 2).alias("dep"),
            F.when(F.get(p, 3).rlike(_DIGITS), F.get(p, 3).try_cast("int")).alias("head"),
        ),
    )


def line_count(field: Column) -> Column:
    """The count of a line, a bigint only when its field is all digits."""
    return F.when(field.rlike(_DIGITS), field.try_cast("bigint"))


def is_malformed(n: Column, pieces: Column) -> Column:
    """No count, or a token of fewer than four pieces.  A line of fewer than three fields has no count."""
    return n.isNull() | F.coalesce(F.exists(pieces, lambda p: F.size(p) < 4), F.lit(True))


def token_at(tokens: Column, position: Column) -> Column:
    """Token at a 1-based position, null when out of range."""
    return F.get(tokens, position - 1)


def first_position(tokens: Column, test) -> Column:
    """1-based position of the first token passing ``test``, else null."""
    found = F.array_position(F.transform(tokens, lambda t: F.coalesce(test(t), F.lit(False))), True)
    return F.when(found > 0, found.cast("int"))


def is_root(t: Column) -> Column:
    return t["head"] == 0


def is_non_root(t: Column) -> Column:
    # A token whose head could not be read counts as non-root.
    return F.coalesce(t["head"] != 0, F.lit(True))


def root_position(tokens: Column) -> Column:
    return first_position(tokens, is_root)


def argument_position(tokens: Column, label: str) -> Column:
    """First non-root token whose dependency label contains ``label``."""
    return first_position(tokens, lambda t: is_non_root(t) & t["dep"].contains(label))


def is_noun_like(pos: Column) -> Column:
    return pos.startswith("NN") | pos.startswith("PRP")


def is_prep(pos: Column) -> Column:
    return F.upper(pos).isin(PREP_TAGS)


def tag_class(pos: Column) -> Column:
    """Coarse class of a tag: V, AJ, AD, or N for everything else."""
    return (
        F.when(pos.startswith("VB"), F.lit("V"))
        .when(pos.startswith("JJ"), F.lit("AJ"))
        .when(pos.startswith("RB"), F.lit("AD"))
        .otherwise(F.lit("N"))
    )


def walk_to_root(tokens: Column, start: Column) -> Column:
    """Follow head links from ``start`` until a token with head 0.

    Returns struct(chain array<int>, reached boolean).  ``chain`` lists the
    positions visited, the start first and the root last.  The fold runs once
    per token, which bounds any walk without a cycle, so a walk still going
    after that many steps is a cycle.  A missing, zero-based or out-of-range
    head stops the walk without reaching the root.
    """
    size = F.size(tokens)

    def head(position: Column) -> Column:
        return token_at(tokens, position)["head"]

    # ``up`` is where the last link of the chain points: 0 once the root is reached.
    init = F.struct(F.array(start).alias("chain"), head(start).alias("up"))

    def step(acc, _token):
        up = acc["up"]
        return F.when(
            (up >= 1) & (up <= size), F.struct(F.array_append(acc["chain"], up).alias("chain"), head(up).alias("up"))
        ).otherwise(acc)

    def finish(acc):
        reached = F.coalesce(acc["up"] == 0, F.lit(False)) & (F.size(acc["chain"]) > 1)
        return F.struct(acc["chain"].alias("chain"), reached.alias("reached"))

    return F.aggregate(tokens, init, step, finish)


def prune_chain(tokens: Column, chain: Column) -> Column:
    """Pruned chain, argument first, root excluded.

    The argument is always kept.  Any other node is kept only when its own tag
    and the tag of the node just below it on the unpruned chain are both
    allowed path tags.
    """
    below_root = F.slice(chain, 1, F.size(chain) - 1)

    def keep(p, i):
        below = F.get(below_root, i - 1)
        return (i == 0) | (
            token_at(tokens, p)["pos"].isin(PATH_TAGS) & token_at(tokens, below)["pos"].isin(PATH_TAGS)
        )

    return F.filter(below_root, keep)


def prep_words(tokens: Column, positions: Column) -> Column:
    """Words of the preposition nodes among ``positions``, in that order."""
    preps = F.filter(positions, lambda p: is_prep(token_at(tokens, p)["pos"]))
    return F.transform(preps, lambda p: token_at(tokens, p)["word"])


def path_template(tokens: Column, root: Column, subj_chain: Column, obj_chain: Column) -> Column:
    """'X', subject-side preps upwards, the root word, object-side preps downwards, 'Y'."""
    words = F.concat(
        F.array(F.lit("X")),
        prep_words(tokens, subj_chain),
        F.array(token_at(tokens, root)["word"]),
        prep_words(tokens, F.reverse(obj_chain)),
        F.array(F.lit("Y")),
    )
    return F.array_join(words, " ")


def subject_slot(tokens: Column, root: Column, subj_chain: Column) -> Column:
    """Label of the subject slot, from the chain node next to the root."""
    top = token_at(tokens, F.element_at(subj_chain, -1))
    below_top = token_at(tokens, F.element_at(subj_chain, -2))
    verb = tag_class(token_at(tokens, root)["pos"])
    return F.when(
        is_prep(top["pos"]),
        F.concat(tag_class(below_top["pos"]), F.lit("::"), top["word"], F.lit(":"), verb),
    ).otherwise(F.concat(tag_class(top["pos"]), F.lit(":"), top["dep"], F.lit(":"), verb))


def object_slot(tokens: Column, root: Column, obj_chain: Column) -> Column:
    """Label of the object slot.

    With R the pruned object chain read from the root outwards: no
    preposition gives ``V:dep(R0):C(R0)``; a preposition at R0 gives
    ``V::word(R0):C(R1)``; a first preposition at Rj, j > 0, gives the first
    form immediately followed by ``C(Rj-1)::word(Rj):C(Rj+1)``.
    """
    outward = F.reverse(obj_chain)
    verb = tag_class(token_at(tokens, root)["pos"])
    r0 = token_at(tokens, F.get(outward, 0))
    r1 = token_at(tokens, F.get(outward, 1))
    found = F.array_position(F.transform(outward, lambda p: is_prep(token_at(tokens, p)["pos"])), True)
    j = found - 1
    direct = F.concat(verb, F.lit(":"), r0["dep"], F.lit(":"), tag_class(r0["pos"]))
    at_j = token_at(tokens, F.get(outward, j))
    before_j = token_at(tokens, F.get(outward, j - 1))
    after_j = token_at(tokens, F.get(outward, j + 1))
    fused = F.concat(
        direct,
        tag_class(before_j["pos"]),
        F.lit("::"),
        at_j["word"],
        F.lit(":"),
        tag_class(after_j["pos"]),
    )
    return (
        F.when(found == 0, direct)
        .when(found == 1, F.concat(verb, F.lit("::"), r0["word"], F.lit(":"), tag_class(r1["pos"])))
        .otherwise(fused)
    )
