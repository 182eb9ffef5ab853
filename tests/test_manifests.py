from ferry.operators import manifests as M


def manifests(spark):
    # Made-up manifest files with the usual damage: CRLF, tabs, blanks, repeats, no final newline.
    rows = [
        ("a", "t_x\r\n\tt_y \r\n\r\nt_x\r\nT_X"),
        ("b", "\n\n"),
        ("c", "t_coupon\nods_coupon\ntopic\n"),
        ("d", ""),
    ]
    return spark.createDataFrame(rows, "manifest string, content string")


def test_line_report(spark):
    got = sorted(tuple(r) for r in M.manifest_lines(manifests(spark)).collect())
    assert got == [
        ("a", 1, "t_x", True, None),
        ("a", 2, "t_y", True, None),
        ("a", 3, "", False, "blank"),
        ("a", 4, "t_x", False, "repeat"),
        ("a", 5, "T_X", True, None),
        ("b", 1, "", False, "blank"),
        ("b", 2, "", False, "blank"),
        ("c", 1, "t_coupon", True, None),
        ("c", 2, "ods_coupon", True, None),
        ("c", 3, "topic", True, None),
        ("d", 1, "", False, "blank"),
    ]


def test_validate_and_targets(spark):
    catalog = spark.createDataFrame([("t_x", "BASE TABLE"), ("topic", "VIEW")], "source_table string, table_type string")
    got = sorted(tuple(r) for r in M.validate_manifest(manifests(spark), catalog).collect())
    assert ("a", 1, "t_x", True, "ods_x") in got
    assert ("a", 3, "T_X", False, "T_X") in got
    assert ("c", 3, "topic", True, "odsopic") in got
    assert not [r for r in got if r[0] in ("b", "d")]


def test_collisions(spark):
    got = sorted(tuple(r) for r in M.target_collisions(manifests(spark)).collect())
    assert got == [("c", "ods_coupon", "ods_coupon"), ("c", "t_coupon", "ods_coupon")]


def test_unmanaged(spark):
    catalog = spark.createDataFrame(
        [("t_x", "BASE TABLE"), ("t_z", "BASE TABLE"), ("v_z", "VIEW")], "source_table string, table_type string"
    )
    got = [tuple(r) for r in M.unmanaged_tables(catalog, manifests(spark)).collect()]
    assert got == [("t_z", "ods_z")]


def test_manifest_files_read_whole(spark, tmp_folder):
    with open(f"{tmp_folder}/nightly.table", "w", newline="") as fh:
        fh.write("t_a\r\n\r\nt_b")
    files = M.read_manifest_files(spark, f"{tmp_folder}/nightly.table")
    got = [tuple(r)[:3] for r in M.manifest_lines(files).orderBy("line_no").collect()]
    assert got == [("nightly", 1, "t_a"), ("nightly", 2, ""), ("nightly", 3, "t_b")]
