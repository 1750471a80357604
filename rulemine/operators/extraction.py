"""From typed fragments to relation instances and slot observations.

``analyze`` does all per-line work in one map-only pass: it locates the
root, subject and object, walks both head chains, assigns the first reject
reason that applies and, for accepted lines, the path template, both slot
labels and both fillers.  Every other operator in this module is a narrow
projection or filter of that result, so a job that needs several of them
still parses each line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulemine.functions.fragments import (
    AUXILIARY_HEADS,
    RESERVED_WORD_PATTERN,
    argument_position,
    fence,
    is_noun_like,
    is_prep,
    object_slot,
    path_template,
    prune_chain,
    root_position,
    subject_slot,
    token_at,
    walk_to_root,
)


def _noun_count(tokens: Column) -> Column:
    return F.size(F.filter(tokens, lambda t: F.coalesce(is_noun_like(t["pos"]), F.lit(False))))


def _has_reserved_word(tokens: Column) -> Column:
    return F.exists(tokens, lambda t: F.coalesce(t["word"].rlike(RESERVED_WORD_PATTERN), F.lit(False)))


def _object_under_subject(tokens: Column, subj: Column, obj_walk_chain: Column) -> Column:
    """Some ancestor of the object (root included) has the subject's word and tag."""
    subject = token_at(tokens, subj)
    ancestors = F.slice(obj_walk_chain, 2, F.size(obj_walk_chain))
    return F.exists(
        ancestors,
        lambda p: (F.lower(token_at(tokens, p)["word"]) == F.lower(subject["word"]))
        & (token_at(tokens, p)["pos"] == subject["pos"]),
    )


def analyze(fragments: DataFrame) -> DataFrame:
    """Annotate typed fragments with argument positions, walks and the reject reason.

    Adds root_pos, subj_pos, obj_pos, subj_walk and obj_walk (raw head
    chains, argument first, root last), walked (both reach the root),
    subj_chain and obj_chain (pruned, argument first, root excluded) and
    reason (null for a line that yields a relation instance).  The result is
    fenced so that filters on ``reason`` do not re-run the walk.
    """
    tokens = F.col("tokens")
    located = fragments.withColumns(
        {
            "root_pos": root_position(tokens),
            "subj_pos": argument_position(tokens, "subj"),
            "obj_pos": argument_position(tokens, "obj"),
        }
    )
    walked = fence(
        located.withColumns(
            {
                "subj_walk": F.when(F.col("subj_pos").isNotNull(), walk_to_root(tokens, F.col("subj_pos"))),
                "obj_walk": F.when(F.col("obj_pos").isNotNull(), walk_to_root(tokens, F.col("obj_pos"))),
            }
        )
    )
    walk_ok = F.coalesce(F.col("subj_walk.reached") & F.col("obj_walk.reached"), F.lit(False))
    root = token_at(tokens, F.col("root_pos"))
    subject = token_at(tokens, F.col("subj_pos"))
    obj = token_at(tokens, F.col("obj_pos"))
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("head_word").isin(AUXILIARY_HEADS), F.lit("auxiliary_head"))
        .when(~F.coalesce(F.col("head_word").rlike("^[a-z]"), F.lit(False)), F.lit("head_not_letter"))
        .when(F.col("root_pos").isNull() | ~root["pos"].startswith("VB"), F.lit("root_not_verb"))
        .when(_noun_count(tokens) < 2, F.lit("too_few_nouns"))
        .when(F.col("subj_pos").isNull() | F.col("obj_pos").isNull(), F.lit("no_subject_or_object"))
        .when(_has_reserved_word(tokens), F.lit("reserved_character"))
        .when(~walk_ok, F.lit("broken_chain"))
        .when(
            _object_under_subject(tokens, F.col("subj_pos"), F.col("obj_walk.chain")),
            F.lit("object_under_subject"),
        )
        .when(is_prep(subject["pos"]) | is_prep(obj["pos"]), F.lit("preposition_filler"))
    )
    return fence(
        walked.withColumns(
            {
                "walked": walk_ok,
                "subj_chain": F.when(walk_ok, prune_chain(tokens, F.col("subj_walk.chain"))),
                "obj_chain": F.when(walk_ok, prune_chain(tokens, F.col("obj_walk.chain"))),
                "reason": reason,
            }
        )
    )


def reject_reasons(analyzed: DataFrame) -> DataFrame:
    return analyzed.select("line_id", "reason")


def label_slots(analyzed: DataFrame) -> DataFrame:
    """Slot labels and fillers of accepted lines."""
    tokens = F.col("tokens")
    return analyzed.where(F.col("reason").isNull()).select(
        "line_id",
        subject_slot(tokens, F.col("root_pos"), F.col("subj_chain")).alias("slot_x"),
        token_at(tokens, F.col("subj_pos"))["word"].alias("x"),
        object_slot(tokens, F.col("root_pos"), F.col("obj_chain")).alias("slot_y"),
        token_at(tokens, F.col("obj_pos"))["word"].alias("y"),
    )


def _instance_columns() -> dict[str, Column]:
    tokens, root = F.col("tokens"), F.col("root_pos")
    return {
        "path": path_template(tokens, root, F.col("subj_chain"), F.col("obj_chain")),
        "slot_x": subject_slot(tokens, root, F.col("subj_chain")),
        "x": token_at(tokens, F.col("subj_pos"))["word"],
        "slot_y": object_slot(tokens, root, F.col("obj_chain")),
        "y": token_at(tokens, F.col("obj_pos"))["word"],
        "n": F.col("n"),
    }


def path_instances(analyzed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One relation instance per accepted line: path, both slots, both fillers, n."""
    columns = [column.alias(name) for name, column in _instance_columns().items()]
    return analyzed.where(F.col("reason").isNull()).select(*keep, *columns)


def line_outcomes(analyzed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every line once: its relation instance, or its reject reason and raw ``value``.

    For jobs that store both, so that lines are parsed once.
    """
    accepted = F.col("reason").isNull()
    columns = [F.when(accepted, column).alias(name) for name, column in _instance_columns().items()]
    status = F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantine"))
    return analyzed.select(*keep, "reason", F.when(~accepted, F.col("value")).alias("value"), *columns, status.alias("status"))


def slot_observations(instances: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Two observations per instance, one per filled slot, each with the full count.

    ``keys`` names extra columns carried along (such as a run id).
    """
    split = instances.select(
        *keys,
        "line_id",
        F.inline(
            F.array(
                F.struct(F.lit("X").alias("role"), F.col("slot_x").alias("slot"), F.col("x").alias("word")),
                F.struct(F.lit("Y").alias("role"), F.col("slot_y").alias("slot"), F.col("y").alias("word")),
            )
        ),
        "path",
        "x",
        "y",
        "n",
    )
    return split.select(*keys, "line_id", "role", "path", "slot", "word", "x", "y", "n")


def locate_arguments(analyzed: DataFrame) -> DataFrame:
    return analyzed.where(~F.col("malformed")).select("line_id", "root_pos", "subj_pos", "obj_pos")


def dependency_chains(analyzed: DataFrame) -> DataFrame:
    """Pruned chains of lines that reach the extraction step with an unbroken walk."""
    reached = F.col("reason").isNull() | F.col("reason").isin("object_under_subject", "preposition_filler")
    return analyzed.where(reached).select("line_id", "root_pos", "subj_chain", "obj_chain")
