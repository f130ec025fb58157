"""Depths in reply trees."""

from forumtone.operators.replies import reply_depths, share_by_depth

SCHEMA = "id string, parent_id string"


def depths(spark, rows):
    found = reply_depths(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    return {r["id"]: r["depth"] for r in found}


def test_chains_of_any_length_have_their_depth(spark):
    chain = [("c0", "t3_story")] + [(f"c{i}", f"t1_c{i - 1}") for i in range(1, 70)]
    assert depths(spark, chain[::-1]) == {f"c{i}": i for i in range(70)}


def test_broken_chains_and_circles_have_no_depth(spark):
    rows = [
        ("top", "t3_s"), ("reply", "t1_top"), ("none", None), ("below none", "t1_none"), ("lost", "t1_gone"), ("below lost", "t1_lost"),
        ("self", "t1_self"), ("x", "t1_y"), ("y", "t1_z"), ("z", "t1_x"), ("on circle", "t1_x"), ("other", "t5_top"), ("case", "t1_TOP"), ("", "t1_"),
    ]
    assert {k: v for k, v in depths(spark, rows).items() if v is not None} == {"top": 0, "reply": 1}
    assert depths(spark, []) == {}


def test_shares_by_depth_count_every_scored_comment(spark):
    scored = spark.createDataFrame([("a", 1, 0), ("b", 0, 0), ("c", 1, 1)], "id string, pos int, neg int")
    known = spark.createDataFrame([("a", 0), ("b", 0), ("unscored", 4)], "id string, depth long")
    got = {tuple(r) for r in share_by_depth(scored, known).collect()}
    assert got == {(0, 2, 0.5, 0.0), (None, 1, 1.0, 1.0)}
