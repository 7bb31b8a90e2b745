from reelrank.llm.decontaminate import drop_contaminated, find_contamination

ITEM = [f"w{i}" for i in range(30)]


def test_reordered_and_partial_passages(spark):
    text = " ".join
    docs = [(1, text(["a", *ITEM, "b"]).upper()), (2, text(ITEM[15:] + ["x", "y"] + ITEM[:15])), (3, text(ITEM[:20])),
            (4, text(ITEM[i] for i in range(0, 30, 2))), (5, None), (6, ""), (7, text([*ITEM, *ITEM]))]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame([(9, text(ITEM)), (10, "too short"), (11, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in find_contamination(docs, items).collect()}
    assert set(found) == {(1, 9), (2, 9), (7, 9)}
    assert all(r.coverage == 1 for r in found.values()) and len(found[2, 9].tiles) == 2
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {3, 4, 5, 6}
    assert find_contamination(docs, items.where("false")).count() == 0


def test_text_ids_and_repeated_rows(spark):
    benchmark = spark.createDataFrame([("q1", "one two three four five six"), ("q2", "too short"), (None, None)], "item_id string, text string")
    docs = spark.createDataFrame([("a", "so: One two three, four five six!"), ("a", "so: One two three, four five six!"), ("b", None)],
                                 "doc_id string, text string")
    assert [(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()] == [("a", "q1")] * 2
    assert find_contamination(docs, benchmark.limit(0)).count() == 0 == find_contamination(docs.limit(0), benchmark).count()
