"""Fingerprints of made-up texts."""

from pyspark.sql import functions as F

from airlens.llm.fingerprints import changed_paragraphs, fingerprint, fingerprint_texts, likeness

TEXT = "First line. More of it!\nSecond line\n\nNew section of some forty letters or so\nLast."


def compare(spark, pairs):
    first, second = fingerprint(F.col("a")), fingerprint(F.col("b"))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        (first == second).alias("same"), likeness(first, second).alias("near"), changed_paragraphs(first, second).alias("changed")
    )
    return [(row["same"], row["near"], [tuple(place) for place in row["changed"]]) for row in rows.collect()]


def test_roots_are_equal_for_equal_texts_only(spark):
    texts = [None, "", "\n", "\n\n", "a", "a\n", "a\n\n", "\na", "a\nb", "a\n\nb", "a\n\n\nb", "ab", "a b", "A", "é", "é", "x" * 100_000, TEXT]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts)], "doc_id long, text string, hash string")
    prints = [row["fingerprint"] for row in fingerprint_texts(docs).orderBy("doc_id").collect()]
    assert prints[: len(texts)] == prints[len(texts) :]
    assert prints[0] == prints[1] and len(set(prints)) == len(texts) - 1
    assert fingerprint_texts(docs.limit(0)).count() == 0


def test_likeness_and_places_of_edits(spark):
    edited = TEXT.replace("Second", "Another")
    appended = TEXT + "\nOne more"
    moved = "\n".join(reversed("alpha\nbeta\ngamma".split("\n")))
    found = compare(spark, [(TEXT, TEXT), (TEXT, edited), (TEXT, appended), (TEXT, "nothing alike"), ("alpha\nbeta\ngamma\n", moved + "\n"), (None, None), ("", "x")])
    assert found[0] == (True, 1.0, [])
    assert not found[1][0] and 0.5 < found[1][1] < 1 and found[1][2] == [(0, 1)]
    # The former last line now ends in a line break, so it changed as well.
    assert 0.5 < found[2][1] < 1 and found[2][2] == [(1, 1), (1, 2)]
    assert found[3] == (False, 0.0, [(0, 0)])
    assert found[4] == (False, 1.0, [])
    assert found[5] == (True, 1.0, []) and found[6] == (False, 0.0, [(0, 0)])


def test_most_of_a_long_text_survives_an_edit_at_its_end(spark):
    text = " ".join(f"word{i}" for i in range(3000))
    near = compare(spark, [(text, text[: len(text) * 2 // 3] + "other words " * 700)])[0][1]
    assert 0.6 < near < 0.9
