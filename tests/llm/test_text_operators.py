"""Text operators against plain Python on small tables.

All texts and pages are made up for the tests; many are odd on purpose: null,
empty, repeated, periodic, without spaces, with repeated and missing keys.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from airlens.llm import bpe, html_text, nearest, packing, phrases, quality, repeats, sharding, similar, stages, token_counts
from airlens.llm.repeats import text_key

WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdéf", k=rng.randint(1, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (120, 90, 70, 60, 200)]
    near = base[0].split()
    near[60] = "changed"
    passage = " ".join(base[4].split()[20:80])
    return [
        None, "", " \n\t ", "one two", "One TWO", *base, " ".join(near), base[1], base[1],
        "start " + passage + " end", "other\n" + passage.replace(" ", "  ", 5), "ab " * 90, "x" * 3000, "<|endoftext|> 日本 !!",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 7 else i % 15, text, "clash", i) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n_chars long").cache()


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(bpe.tokenizer_folder(), bpe.RANK_FILE))


def test_encoding_equals_the_library(docs, tokens):
    coder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs, tokens, carry=("text",)), tokens).collect()
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == coder.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")


def test_shards_are_exact_and_gapless(docs):
    rows = sharding.shuffle_into_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(docs.limit(0), 4).count() == 0


def test_hypergeometric_draws_have_the_right_mean():
    rng = random.Random(1)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(sum(draws) / len(draws) - 6) < 0.15 and min(draws) >= 0 and max(draws) <= 20


def test_quality_counts(docs):
    for row in quality.quality_rules(docs, ("text",)).collect():
        words = re.findall(WORD, row["text"] or "")
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i : i + 3])] > 1}
        assert row["n_repeat_words"] == len(again)


@pytest.mark.parametrize("part", [2, 2000])
def test_similar_groups_equal_brute_force(docs, monkeypatch, part):
    monkeypatch.setattr(similar, "PART_ROWS", part)
    texts = [r["text"] for r in docs.select("text").collect()]
    sets = {}
    for text in texts:
        words = re.findall(WORD, (text or "").lower())
        sets[text] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    rows = similar.similar_groups(docs.withColumn("n", F.col("n_chars")), 3, 90, key="n").collect()
    group = {r["n"]: r["component_id"] for r in rows}
    for i, a in enumerate(texts):
        linked = [j for j, b in enumerate(texts) if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])]
        assert all(group[i] == group[j] for j in linked)
        assert group[i] == i or len(linked) > 1


@pytest.mark.parametrize("hot", [1, 5000])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, hot):
    monkeypatch.setattr(repeats, "BLOCK_SEGMENTS", hot)
    split = {r["key"]: re.findall(WORD, r["text"] or "") for r in docs.select(text_key().alias("key"), "text").collect()}
    texts = [re.findall(WORD, r["text"] or "") for r in docs.select("text").collect()]
    windows = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    found = {r["key"]: r["kept"] for r in phrases.remove_passages(docs).collect()}
    for key, words in split.items():
        gone = {i + j for i in range(len(words) - 34) for j in range(35) if windows[tuple(words[i : i + 35])] > 1}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found.get(key, " ".join(words)) == kept


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack_texts(docs, capacity=128).toPandas().sort_values(["sequence_id", "offset"])
    groups = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == groups.cumsum() - rows["length"]).all() and groups.sum().max() <= 128
    assert groups.ngroups <= -(-rows["length"].sum() // 128) + 1
    assert packing.pack_texts(docs.limit(0)).count() == 0


def test_token_counts_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SPAN_BLOCKS", 2)
    ids = np.array([5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9, 8], dtype="<u2")
    blocks = [("f", i, ids[2 * i : 2 * i + 2].tobytes()) for i in range(6)] + [("g", 0, b""), (None, 0, ids[:2].tobytes())]
    rows = token_counts.count_tokens(spark.createDataFrame(blocks, "file string, block int, tokens binary"), 9)
    found = sorted((r["file"] or "", r["document"], r["start"], r["n_tokens"]) for r in rows.collect())
    assert found == [("", 0, 0, 1), ("f", 0, 0, 1), ("f", 1, 2, 0), ("f", 2, 3, 7), ("f", 3, 11, 1)]


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><body><nav>Menu</nav><div class=box><p>Seen everywhere</div>"
        "<div class=c><p>Story {0} &amp; more<p>a<br>b  {0}</div><div id=comments><p>nice {0}</div><script>'</p>'</script>"
    )
    rows = [(i, f"http://h.org/{i}", page.format(i)) for i in range(20)] + [(99, None, None)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 & more\na b 3" and found[99] == ""


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'>{}<div class=sidebar>Links</div></div>",
        "<div class=menu-closed><ul class=menu><li>Home</ul>{}</div>",
        "<form id=aspnet action=/><input name=q>{}<div class=search>Find</div></form>",
        "<div class=navigation-wrapper><main>{}</main></div><div>Short</div>",
    ],
)
@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=text>{}</div>"])
def test_wrappers_named_like_furniture_keep_the_article(page, around):
    story = "<h1>Story</h1><p>A long paragraph of the story.</p><section id=related-work><p>Earlier studies.</p></section>"
    comments = "<div class=comments><p>nice</div>"
    text = html_text.main_text(page.format(around.format((story if "article" in around else story.replace("related-", "")) + comments)), set())
    assert text == "Story\nA long paragraph of the story.\nEarlier studies." or text.endswith("studies.\nShort")


def test_broken_tags_are_read_once():
    for broken in ("<a ", '<a "', "<a '", "<", "<!", "<b x='\"", "</", "<!--"):
        assert html_text.main_text("<p>Text</p>" + broken * 300_000, set()).startswith("Text")


def test_copies_of_a_page_keep_their_lists_and_tables(spark):
    page = (
        "<html><body><div class=links><ul><li>Home<li>About</ul></div><div class=story><div class=lead>Lead {0}</div>"
        "<ul><li>first {0}<li>second</ul><table><tr><td>cell {0}</table></div><script>var seen = {1}</script>"
    )
    rows = [(i, f"http://copies.org/{i}", page.format("one", i)) for i in range(15)]
    # Most of this host is one page; its own menu still repeats on every page.
    rows += [(100 + i, f"http://most.org/{i}", page.format(max(i, 60), i)) for i in range(80)]
    rows += [(200 + i, f"http://most.org/o{i}", page.format(f"other {i}", i).replace("class=story", "class=other")) for i in range(12)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == "Home\nAbout\nLead one\nfirst one\nsecond\ncell one" for i in range(15))
    assert found[100] == "Lead 60\nfirst 60\nsecond\ncell 60"


def test_notices_among_the_paragraphs_of_articles(spark):
    page = "<body><article><h1>News</h1><p>Story {0}</p><p>{1}</p><p>All rights reserved.</p></article>"
    rows = [(i, f"http://h.org/{i}", page.format(i, "Often said." if i % 2 else "")) for i in range(30)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "News\nStory 3\nOften said." and found[4] == "News\nStory 4"


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    vectors = [v.tolist() for v in rng.normal(size=(600, 8))] + [[1.0] * 8] * 60 + [None, [0.0] * 8, [float("nan")] * 8]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = nearest.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=5).toPandas()
    table = np.array([np.float32(v) for v in vectors[:660]], dtype=float)
    hits = 0
    for query, found in rows.groupby("query_id"):
        score = table @ table[query]
        score[query] = -np.inf
        hits += (found["score"] >= np.sort(score)[-5] - 1e-9).sum()
        assert query not in set(found["vec_id"]) and sorted(found["rank"]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * len(rows) and rows["query_id"].nunique() == 33


def test_nearest_neighbours_recall_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)  # 128 leaves a tree
    table = np.random.default_rng(1).normal(size=(4000, 24)).astype(np.float32).astype(float)
    table[3000:3030] = table[0]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    rows = nearest.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, found in rows.groupby("query_id"):
        score = table @ table[query]
        score[query] = -np.inf
        hits += (found["score"] >= np.sort(score)[-10] - 1e-9).sum()
    assert hits >= 0.9 * 200 * 10


def test_nearest_neighbours_without_vectors(spark):
    frame = spark.createDataFrame([(20, None), (40, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert nearest.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).count() == 0
    assert nearest.nearest_neighbours(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_long_white_space_is_packed_whole(spark):
    text = "a" + " " * 1_000_000 + "b" + "\n" * 1_000_000
    rows = packing.pack_texts(spark.createDataFrame([(1, text)], "doc_id long, text string")).toPandas().sort_values("piece")
    assert rows["start"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()


def test_stages_take_columns_of_any_name(docs):
    names = ["n_words", "kept", "_text", "_text_key", "text_key", "row", "new_text", "group"]
    odd = docs.withColumns({name: F.col("doc_id") for name in names})
    cut = stages.cut_repeated_passages(stages.keep_one_of_similar(stages.keep_good(odd)))
    plain = stages.cut_repeated_passages(stages.keep_one_of_similar(stages.keep_good(docs)))
    assert cut.columns == odd.columns
    assert all(row[name] == row["doc_id"] for row in cut.collect() for name in names)
    assert sorted(cut.select(*docs.columns).collect(), key=str) == sorted(plain.collect(), key=str)


def test_stages_keep_columns_and_clean_texts(docs):
    one = stages.keep_one_of_similar(stages.keep_good(docs))
    cut = stages.cut_repeated_passages(one)
    assert one.columns == cut.columns == docs.columns
    assert cut.count() == one.count() > 0
