"""Extraction cases traced by hand: accepted lines and every reject reason."""

from __future__ import annotations

import pytest

from rulemine.plans.corpus import analyzed_of
from rulemine.operators import extraction
from tests.conftest import lines_frame

ACCEPTED = {
    "ok1": ("causes", "smoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2",
            ("X causes Y", "N:nsubj:V", "smoke", "V:dobj:N", "cough")),
    "ok2": ("leads", "smoke/NN/nsubj/2 leads/VBZ/ROOT/0 to/TO/prep/2 cough/NN/pobj/3",
            ("X leads to Y", "N:nsubj:V", "smoke", "V::to:N", "cough")),
    "ok3": ("caused", "cough/NN/nsubjpass/2 caused/VBN/ROOT/0 by/IN/prep/2 smoke/NN/pobj/3",
            ("X caused by Y", "N:nsubjpass:V", "cough", "V::by:N", "smoke")),
    "ok4": ("came", "steam/NN/nsubj/2 came/VBD/ROOT/0 out/IN/prep/2 of/IN/pcomp/3 pipe/NN/pobj/4",
            ("X came out of Y", "N:nsubj:V", "steam", "V::out:N", "pipe")),
    "ok5": ("seems", "rash/NN/nsubj/2 seems/VBZ/ROOT/0 due/JJ/acomp/2 to/TO/prep/3 heat/NN/pobj/4",
            ("X seems to Y", "N:nsubj:V", "rash", "V:acomp:AJAJ::to:N", "heat")),
    "ok6": ("gave", "nurse/NN/nsubj/2 gave/VBD/ROOT/0 them/PRP/iobj/2 pills/NNS/dobj/2",
            ("X gave Y", "N:nsubj:V", "nurse", "V:iobj:N", "them")),
    "ok7": ("rose", "blood/NN/nn/2 pressure/NN/nsubj/3 rose/VBD/ROOT/0 to/TO/prep/3 180/CD/pobj/4",
            ("X rose Y", "N:nsubj:V", "pressure", "V:pobj:N", "180")),
    "ok8": ("said", "said/VBD/ROOT/0 smoke/NN/nsubj/3 causes/VBZ/ccomp/1 cough/NN/dobj/3",
            ("X said Y", "V:ccomp:V", "smoke", "V:ccomp:V", "cough")),
    "ok9": ("grew", "after/IN/prep/4 rain/NN/nsubj/3 fell/VBD/pcomp/1 grew/VBD/ROOT/0 crops/NNS/dobj/4",
            ("X after grew Y", "V::after:V", "rain", "V:dobj:N", "crops")),
    "ok10": ("was", "fever/NN/nsubj/2 was/VBD/ROOT/0 in/IN/prep/2 town/NN/pobj/3",
             ("X was in Y", "N:nsubj:V", "fever", "V::in:N", "town")),
    "ok11": ("causes", "smoke/NN/nsubj/3 and/or/CC/cc/1 causes/VBZ/ROOT/0 cough/NN/dobj/3",
             ("X causes Y", "N:nsubj:V", "smoke", "V:dobj:N", "cough")),
}

REJECTED = {
    "bad1": ("has", "child/NN/nsubj/2 has/VBZ/ROOT/0 fever/NN/dobj/2", "auxiliary_head"),
    "bad2": ("'s", "child/NN/nsubj/2 's/VBZ/ROOT/0 fever/NN/dobj/2", "head_not_letter"),
    "bad3": ("cause", "smoke/NN/nsubj/2 cause/NN/ROOT/0 of/IN/prep/2 cough/NN/pobj/3", "root_not_verb"),
    "bad4": ("causes", "this/DT/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2", "too_few_nouns"),
    "bad5": ("rose", "blood/NN/nn/2 pressure/NN/nsubj/3 rose/VBD/ROOT/0", "no_subject_or_object"),
    "bad6": ("shows", "x-ray/NN/nsubj/2 shows/VBZ/ROOT/0 break/NN/dobj/2", "reserved_character"),
    "bad7": ("fell", "level/NN/nsubj/4 of/IN/prep/1 sugar/NN/pobj/2 fell/VBD/ROOT/0", "object_under_subject"),
    "bad8": ("causes", "that/IN/nsubj/2 causes/VBZ/ROOT/0 lung/NN/nn/4 damage/NN/dobj/2", "preposition_filler"),
    "bad9": ("causes", "smoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN", "malformed"),
    "bad10": ("causes", "smoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/9", "broken_chain"),
    "bad11": ("causes", "smoke/NN/nsubj/2 causes/VBZ/ROOT/0 of/IN/prep/4 cough/NN/pobj/3", "broken_chain"),
}

# Malformed or odd line shapes, made up for the test.
ODD = {
    101: ("", "malformed"),
    102: ("   ", "malformed"),
    103: ("causes\tsmoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2\tn/a", "malformed"),
    104: ("causes\tsmoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2\t12.0", "malformed"),
    105: ("causes\tsmoke/NN/nsubj/2  causes/VBZ/ROOT/0 cough/NN/dobj/2\t10", "malformed"),
    106: ("causes\tsmoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2 \t10\r", None),
    107: ("causes\tsmoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2\t10x", "malformed"),
    108: ("causes\tsmoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2", "malformed"),
    109: ("Causes\tsmoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2\t10", "head_not_letter"),
    110: ("causes\tsmoke/NN/nsubj/3 causes/VBZ/dep/3 cough/NN/dobj/2\t10", "root_not_verb"),
}


def _lines(cases):
    rows = []
    for i, (name, case) in enumerate(sorted(cases.items())):
        head, fragment = case[0], case[1]
        rows.append((i + 1, name, f"{head}\t{fragment}\t10\t1990,10"))
    return rows


@pytest.fixture(scope="module")
def analyzed(spark):
    rows = _lines(ACCEPTED) + [(200 + i, n, v) for i, n, v in _lines(REJECTED)]
    rows += [(line_id, f"odd{line_id}", value) for line_id, (value, _) in ODD.items()]
    names = {line_id: name for line_id, name, _ in rows}
    frame = lines_frame(spark, [(line_id, value) for line_id, _, value in rows])
    out = analyzed_of(frame).cache()
    return out, names


def test_accepted_instances(analyzed):
    out, names = analyzed
    got = {
        names[r.line_id]: (r.path, r.slot_x, r.x, r.slot_y, r.y)
        for r in extraction.path_instances(out).collect()
    }
    for name, case in ACCEPTED.items():
        assert got[name] == case[2], name


def test_reject_reasons(analyzed):
    out, names = analyzed
    reasons = {names[r.line_id]: r.reason for r in extraction.reject_reasons(out).collect()}
    for name, case in REJECTED.items():
        assert reasons[name] == case[2], name
    for line_id, (_, reason) in ODD.items():
        assert reasons[f"odd{line_id}"] == reason, line_id
    for name in ACCEPTED:
        assert reasons[name] is None, name


def test_chains_and_positions(analyzed):
    out, names = analyzed
    chains = {names[r.line_id]: (r.root_pos, list(r.subj_chain), list(r.obj_chain))
              for r in extraction.dependency_chains(out).collect()}
    assert chains["ok4"] == (2, [1], [5, 4, 3])
    assert chains["ok7"] == (3, [2], [5])
    assert chains["ok9"] == (4, [2, 3, 1], [5])
    located = {names[r.line_id]: (r.root_pos, r.subj_pos, r.obj_pos)
               for r in extraction.locate_arguments(out).collect()}
    assert located["ok8"] == (1, 2, 4)
    assert located["bad5"] == (3, 2, None)


def test_a_line_is_split_once(spark):
    analyzed = analyzed_of(lines_frame(spark, [(1, "causes\tsmoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2\t10")]))
    plan = extraction.path_instances(analyzed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(", /, -1)") == 1
