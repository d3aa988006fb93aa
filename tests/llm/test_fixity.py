"""The audit of two replicas against a plain comparison of their records."""

import random

from starloom.llm.fixity import audit_replicas

COLUMNS = "archive string, offset long, record_id long, payload string, start long"


def plain_audit(left, right):
    held = [{}, {}]
    for side, rows in zip(held, (left, right)):
        for archive, offset, record, payload, _ in rows:
            side.setdefault((archive or "", offset), []).append((str(record), str(payload), payload is None))
    places = {k for k in held[0] | held[1] if sorted(held[0].get(k, [])) != sorted(held[1].get(k, []))}
    state = lambda k: "missing" if k not in held[1] else "added" if k not in held[0] else "changed"
    return sorted((*k, state(k)) for k in places)


def test_audit_finds_exactly_the_damage(spark):
    rng = random.Random(4)
    rows = [(f"a{k % 3}", 700 * (k // 3), k, rng.choice(["", "x" * 5000, "é", None, str(k)]), 0) for k in range(400)]
    rows += rows[:5]
    # Damage made up for this test: a changed, a lost, a repeated and an extra record.
    copy = list(rows)
    copy[17] = (*rows[17][:3], "damaged", 0)
    copy[30] = (*rows[30][:3], None if rows[30][3] is not None else "", 0)
    del copy[200]
    copy += [rows[50], ("a9", 3, 999, "new", 0), (None, 0, None, "new", 0)]
    rng.shuffle(copy)
    got = audit_replicas(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(copy, COLUMNS), span=2048, fanout=4).collect()
    assert sorted((r.archive, r.offset, r.state) for r in got) == plain_audit(rows, copy)
    assert len(got) == 6


def test_equal_and_odd_replicas(spark):
    rows = [(None, None, None, None, 0), ("a", None, 1, "x", 0), ("a", None, 1, "x", 0), ("a", 0, 2, "y", 0)]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert audit_replicas(docs, docs).count() == 0
    assert audit_replicas(docs.limit(0), docs.limit(0)).count() == 0
    assert sorted(r.state for r in audit_replicas(docs, docs.where("payload = 'y'")).collect()) == ["missing", "missing"]
