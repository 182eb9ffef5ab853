import random

from ferry.operators import landed as T

SEP = "\x01"


def order_fields(i, remark="r", ctime="2024-01-02 10:00:00.0", mtime="null"):
    return [str(i), f"NO{i}", "7", "3", "12.50", "1", "PAID", remark, "false", ctime, mtime]


def lines_of(records):
    """Made-up staged files: records joined by \\x01 and split at line breaks, as the old loader wrote them."""
    out = []
    for path, recs in records.items():
        n = 0
        for rec in recs:
            for piece in SEP.join(rec).split("\n"):
                n += 1
                out.append((path, n, piece))
    return out


def brute_recover(rows):
    """The sequential reading of each file, line by line."""
    by_path = {}
    for path, n, line in sorted(rows):
        by_path.setdefault(path, []).append((n, line))
    found = set()
    for path, lines in by_path.items():
        cur = None
        for n, line in lines:
            cur = [n, line, 1] if cur is None else [cur[0], cur[1] + "\n" + line, cur[2] + 1]
            k = len(cur[1].split(SEP))
            if k >= 11:
                if k == 11:
                    found.add((path, cur[0], cur[2], cur[1]))
                cur = None
    return found


def test_parse_types_and_quarantine(spark):
    good = SEP.join(order_fields(1, remark="null"))
    bad_ts = SEP.join(order_fields(2, ctime="2024-01-02 10:00:00"))
    bad_amount = SEP.join(order_fields(3)).replace("12.50", "12.505")
    twelve = SEP.join(order_fields(4, remark="a" + SEP + "b"))
    df = spark.createDataFrame(
        [("stage/240101010000/t/part-m-00000", i + 1, l) for i, l in enumerate([good, bad_ts, bad_amount, twelve])],
        "path string, line_no long, line string",
    )
    records, quarantine = T.read_landed_text(df)
    got = records.collect()
    assert [r["order_id"] for r in got] == [1]
    assert got[0]["remark"] is None and str(got[0]["amount"]) == "12.50"
    assert sorted(r["line_no"] for r in quarantine.collect()) == [2, 3, 4]


def test_recover_matches_sequential_reading(spark):
    rnd = random.Random(3)
    files = {}
    for f in range(4):
        recs = []
        for i in range(rnd.randint(5, 40)):
            remark = rnd.choice(["ok", "two\nlines", "a\n\nb\nc", "x" + SEP + "y", "", "null", "end\n"])
            recs.append(order_fields(f * 1000 + i, remark=remark))
        files[f"stage/24010{f}010000/t/part-m-0000{f}"] = recs
    rows = lines_of(files)
    # A record cut short at the end of one file.
    rows.append(("stage/240100010000/t/part-m-00000", 10_000, SEP.join(order_fields(999)[:5])))
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    expected = {(p, n, k, text.split(SEP)[0]) for p, n, k, text in brute_recover(rows)}
    for chunk in (3, 50_000):
        records, quarantine = T.recover_split_records(df, chunk_lines=chunk)
        got = {(r["path"], r["first_line_no"], r["lines"], str(r["order_id"])) for r in records.collect()}
        assert got == expected
        kept_lines = sum(r["lines"] for r in records.collect())
        assert kept_lines + quarantine.count() == len(rows)


def test_lines_without_separators_are_set_aside_unjoined(spark):
    # Made-up files: one without any separator, longer than a chunk, and one good record elsewhere.
    rows = [("stage/1/t/a", n, f"text {n}") for n in range(1, 31)] + [("stage/1/t/b", 1, SEP.join(order_fields(5)))]
    landed = spark.createDataFrame(rows, "path string, line_no long, line string")
    records, quarantine = T.recover_split_records(landed, chunk_lines=7)
    assert [(r["path"], r["order_id"]) for r in records.collect()] == [("stage/1/t/b", 5)]
    assert sorted((r["line_no"], r["first_line_no"]) for r in quarantine.collect()) == [(n, 1) for n in range(1, 31)]


def test_dedupe_keeps_latest_stamp(spark):
    rows = [
        ("stage/240101010000/t/part-m-00000", 1, SEP.join(order_fields(1, mtime="2024-01-02 10:00:00.0"))),
        ("stage/240102010000/t/part-m-00000", 1, SEP.join(order_fields(1, mtime="2024-01-03 10:00:00.5"))),
        ("stage/240101010000/t/part-m-00000", 2, SEP.join(order_fields(2))),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    records, _ = T.read_landed_text(df)
    got = {r["order_id"]: r["stamp"] for r in T.dedupe_records(records).collect()}
    assert got == {1: "240102010000", 2: "240101010000"}
    days = T.restaged_days(records).collect()
    assert [(r["stamps"], r["records"]) for r in days] == [(2, 3)]
