import math
from collections import Counter

import pytest

from corpus_pipeline import mix
from ferry.llm import mixing
from ferry.llm.mixing import mix_sources, source_weights


def test_weights_meet_limit_and_entropy(spark):
    totals = spark.createDataFrame([("a", 800), ("b", 150), ("c", 50)], "key string, tokens long")
    rows = {r.key: r for r in source_weights(totals, 3.0).collect()}
    assert sum(r.weight for r in rows.values()) == pytest.approx(1)
    assert rows["a"].passes == 1 and rows["c"].passes == pytest.approx(3, abs=1e-3)
    for key, r in rows.items():  # tokens read are in proportion to weights
        assert r.passes * r.tokens / r.weight == pytest.approx(800 / rows["a"].weight)
    rows = source_weights(totals, target_entropy=0.9).collect()
    assert -sum(r.weight * math.log(r.weight) for r in rows) == pytest.approx(0.9, abs=1e-3)


def test_every_document_stays_and_budgets_are_met(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 16)
    rows = [(i, "w " * (i % 7), "big" if i % 10 else None, "x") for i in range(2000)] + [(5, "w w", "tiny", None)] * 40
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, key string")
    got = mix_sources(df, max_repetition=2.5).collect()
    assert Counter(tuple(r)[:4] for r in got if r.mix_pass == 1) == Counter(rows)
    tokens, first = Counter(), Counter()
    for r in got:
        tokens[r.source] += len(r.text.split()) + 1
        first[r.source] += (len(r.text.split()) + 1) * (r.mix_pass == 1)
    assert tokens["big"] == first["big"]
    assert tokens["tiny"] / first["tiny"] == pytest.approx(2.5, abs=0.05)
    assert 1 < tokens[None] / first[None] < 2.5
    assert mix_sources(df.limit(0)).collect() == []
    assert mix_sources(spark.createDataFrame([(None, None, None)], df.drop("key").schema)).count() == 1


def test_readings_of_a_document_lie_apart(spark):
    rows = [(i, f"text {i}", "small" if i % 4 == 0 else "big") for i in range(2000)]
    got = [r.doc_id for r in mix(spark, spark.createDataFrame(rows, "doc_id int, text string, source string"), "").collect()]
    places = {}
    for place, doc_id in enumerate(got):
        places.setdefault(doc_id, []).append(place)
    apart = [b - a for a, b in (own for own in places.values() if len(own) == 2)]
    assert len(apart) > 200 and min(apart) > len(got) / 4
