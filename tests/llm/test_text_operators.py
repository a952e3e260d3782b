"""Each text operator against a plain version of its rule, on made-up rows
that include nulls, empty and repeated texts, and on the smaller tables."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loadwright.llm import contamination, licences, line_runs, near_copies, neighbours, page_text, pieces, preferences, repeats, toxicity
from tests.conftest import data_dir

ALNUM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile("[^\x20\x09-\x0D]+")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Invented texts that share passages, lines and words."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    base = [" ".join(draw.choice(words) for _ in range(500)) for _ in range(3)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(5):
            text, at = draw.choice(base), draw.randrange(2000)
            parts.append(text[at : at + draw.choice((60, 399, 400, 401, 900))])
        rows.append((i, "\n".join(parts)))
    for i in range(60, 70):
        copy = base[0].split()
        copy[draw.randrange(500)] = "changed"
        rows.append((i, " ".join(copy)))
    return rows + [(80, None), (81, ""), (82, "x" * 900), (83, "ab" * 600), (84, "ab" * 600), (84, "ab" * 600), (85, "one two"), (86, "One\ttwo"), (None, "one two")]


@pytest.fixture(scope="module")
def texts(spark):
    rows = made_up_texts()
    return rows, spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id bigint, text string, n_lines string").repartition(3)


def sort(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_shared_lines(texts):
    rows, df = texts
    holders = collections.defaultdict(set)
    def key(line):
        return low(line.strip(" \t\n\x0b\x0c\r"))

    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_runs.drop_shared_lines(df).select("doc.doc_id", "n_lines", "n_dropped", "kept").collect()
    assert sort(got) == sort(expected)


def test_runs_are_merged_by_level_and_tell_new_lines(spark, tmp_path):
    runs = line_runs.LineRuns(spark, str(tmp_path), fanout=2)
    for i in range(4):
        runs.add(spark.createDataFrame([(i, b"all"), (i, b"own%d" % i)], "id bigint, key binary"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert (4, 3) in [(r["documents"], r["last"]) for r in runs.entries().collect()]
    new = spark.createDataFrame([(9, b"all"), (9, b"new")], "id bigint, key binary")
    assert [bytes(r["key"]) for r in runs.unseen(new).collect()] == [b"new"]


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_verbatim_matches(texts, spark, block_bytes):
    rows, df = texts
    items = [(1, " ".join(rows[0][1].split()[5:30])), (2, "One, TWO"), (3, None), (4, "never seen words"), (5, rows[60][1][:300])]
    windows = collections.defaultdict(set)
    for i, text in items:
        words = ALNUM.findall(low(text))
        size = min(13, len(words))
        for a in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[a : a + size])].add(str(i))
    expected = []
    for i, text in rows:
        words, hit, found = ALNUM.findall(low(text)), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                own = windows.get(tuple(words[a : a + size]))
                if own:
                    found |= own
                    hit |= set(range(a, a + size))
        expected.append((i, len(words), len(hit), ",".join(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)))
    got = contamination.contamination(df, spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)
    names = F.concat_ws(",", F.array_sort(F.array_distinct("matches.item")))
    assert sort(got.select("doc.doc_id", "n_words", "n_hit", names, "contaminated").collect()) == sort(expected)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_copies(texts, words, percent):
    rows, df = texts
    rows = [r for r in rows if r[0] is not None]
    sets = []
    for i, text in rows:
        own = SPACED.findall(low(text))
        sets.append((i, {tuple(own[a : a + words]) for a in range(max(1, len(own) - words + 1))} if own else set()))
    parent = {i: i for i, _ in rows}
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                first, second = sorted((root(i), root(j)))
                parent[second] = first
    expected = [(i, len(x), root(i)) for i, x in sets]
    assert sort(near_copies.near_copy_groups(df, words=words, percent=percent).collect()) == sort(expected)


def test_count_tree_finds_every_possible_pair():
    counts = np.random.default_rng(1).poisson(2, (150, near_copies.GROUPS))
    counts[75:] = counts[:75] + (np.arange(near_copies.GROUPS) < 3)
    component = np.arange(150) // 2
    found = {tuple(sorted(p)) for a, b in near_copies.CountTree(counts, component).pairs(80) for p in zip(a.tolist(), b.tolist())}
    sizes = counts.sum(axis=1)
    expected = {(a, b) for b in range(150) for a in range(b) if component[a] != component[b]
                and np.minimum(counts[a], counts[b]).sum() * 180 >= 80 * (sizes[a] + sizes[b])}
    assert found == expected and len(expected) >= 75


def test_search_of_blocks_gives_out_only_pairs_that_can_link():
    """Many unlike sets can share a shingle; their pairs must not leave the task."""
    draw = np.random.default_rng(2)
    counts = np.repeat(draw.poisson(1, (15, near_copies.FINE)), 6, axis=0) + (draw.random((90, near_copies.FINE)) < 0.05)
    counts[:3, 0] += 300  # does not fit in one byte
    key, component, place = np.repeat([1, 2, 5, 6], [2, 60, 8, 20]), np.arange(90) // 2, draw.integers(0, 40, 90)
    kinds = [f"<u{1 if c.max() < 256 else 2}" for c in counts]
    rows = pa.table({"key": key, "set_id": np.arange(90), "place": place, "component": component,
                     "counts": pa.array([c.astype(k).tobytes() for c, k in zip(counts, kinds)], pa.binary())})
    found = [p for b in near_copies._still_apart(80)(rows.to_batches(max_chunksize=7)) for p in zip(*(c.to_pylist() for c in b.columns))]
    sizes = counts.sum(axis=1)
    expected = [(a, b) for b in range(90) for a in range(b) if key[a] == key[b] and component[a] != component[b]
                and 180 * min(np.minimum(counts[a], counts[b]).sum(), sizes[a] - place[a], sizes[b] - place[b]) >= 80 * (sizes[a] + sizes[b])]
    assert sorted(found) == sorted(expected) and 20 < len(expected) < 300


def test_repeats_of_copies_are_joined_without_the_driver(spark, monkeypatch):
    """Rows of many copies pack well, so a broadcast of them may look small and fill the driver."""
    plans = []
    write = DataFrameWriter.parquet

    def watched(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    df = spark.range(50).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    found = repeats.remove_repeats(df)
    assert {(r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == {(len(text), 1, b"")}
    plans.append(found._jdf.queryExecution().toString())
    assert not re.search(r"BroadcastHashJoin \[(text_key|mark#\w+, around)", "".join(plans))


@pytest.mark.parametrize("most", [repeats.SHARD_ROWS, 3])
def test_repeated_passages(texts, monkeypatch, most):
    sort_marks = repeats._spans

    def watched(length):
        def search(batches):
            def seen():
                sizes = collections.Counter()
                for batch in batches:
                    sizes.update(batch.column("mark").to_pylist())
                    assert max(sizes.values(), default=0) <= most, "a task gathers all places of a common mark"
                    yield batch
            return sort_marks(length)(seen())
        return search

    monkeypatch.setattr(repeats, "SHARD_ROWS", most)
    monkeypatch.setattr(repeats, "_spans", watched)
    rows, df = texts
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = collections.Counter(t[a : a + 400] for _, t in data for a in range(len(t) - 399))
    expected = []
    for i, text in data:
        covered = bytearray(len(text))
        for a in range(len(text) - 399):
            if seen[text[a : a + 400]] > 1:
                covered[a : a + 400] = b"\1" * 400
        kept = bytes(b for b, gone in zip(text, covered) if not gone)
        expected.append((i, len(text), sum(covered), len([x for x in bytes(covered).split(b"\0") if x]), kept))
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in
           repeats.remove_repeats(df).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()]
    assert sort(got) == sort(expected)


def test_repeats_are_found_before_a_suffix_that_stands_alone():
    left, right = repeats.repeated([b"x", b"y", b"z"], [b"m" * 400, b"m" * 400, b"z" * 400], np.zeros(3, dtype=np.int64))
    assert left.tolist() == [0, 0, -1] and right.tolist() == [400, 400, 0]


def test_passages_of_a_common_mark_are_counted_in_blocks(spark, monkeypatch, tmp_path):
    """Made-up texts around one common notice; most of its passages are the same in all of them."""
    draw = random.Random(5)
    def letters(n):
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    notice, texts = letters(700), []
    for _ in range(60):
        texts.append(letters(500) + notice + letters(500))
    monkeypatch.setattr(repeats, "SHARD_ROWS", 3)
    monkeypatch.setattr(repeats, "scratch_path", lambda *_: str(tmp_path / "run"))
    found = repeats.remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    # The letters next to the notice may be the same in two texts by chance.
    assert all(700 <= r.n_removed <= 706 and r.n_spans == 1 for r in found)
    places, made = (sum(spark.read.parquet(str(tmp_path / "run" / t)).count() for t in names) for names in (["crowded"], ["blocks", "passages"]))
    assert places >= 60 and made < places * 369 / 4


def test_few_passages_of_a_common_mark_are_looked_up(spark, monkeypatch, tmp_path):
    """Made-up texts around one common notice: those searched together tell that
    it is repeated, so its passages need no partners from all other texts."""
    draw = random.Random(7)
    def letters(n):
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    notice = letters(700)
    texts = [letters(500) + notice + letters(500) for _ in range(120)]
    monkeypatch.setattr(repeats, "SHARD_ROWS", 30)
    monkeypatch.setattr(repeats, "scratch_path", lambda *_: str(tmp_path / "run"))
    joined, frame = [], type(spark.range(1))
    join = frame.join

    def watched(self, other, on=None, how=None):
        found = join(self, other, on, how)
        if isinstance(on, list) and "whole" in on:
            joined.append(found)
        return found

    monkeypatch.setattr(frame, "join", watched)
    found = repeats.remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert all(700 <= r.n_removed <= 706 and r.n_spans == 1 for r in found)
    places = spark.read.parquet(str(tmp_path / "run" / "crowded")).count()
    assert len(joined) == 2 and sum(df.count() for df in joined) < 2 * places  # about one for each side


def test_pieces_restore_texts_and_do_not_depend_on_chunks(spark):
    model = pieces.read_model()
    rows = [(0, None), (1, ""), (2, "a" * 3000), (3, "  two  spaces ▁ mark \n\t"), (4, "日本語" * 300), (5, "the and " * 400), (6, "=" * 500), (7, "a=-" * 99 + " " * 120)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    found = []
    for chunk in (33, 50, 700, 100_000):
        got = sorted(pieces.encode_texts(df, model, chunk=chunk).collect(), key=lambda r: r["doc"]["doc_id"])
        assert [r["decoded"] for r in got] == [t or "" for _, t in rows]
        found.append([r["ids"] for r in got])
    assert all(f == found[-1] for f in found)


def test_words_found_together_have_the_pieces_of_words_found_alone():
    vocabulary = pieces.Vocabulary(pieces.read_model())
    made_up = [t or "" for _, t in made_up_texts()] + [" a\0b \0a", " end.\n\nNext\t&&&", " 🤷 日本語 naïve " + "ab" * 300, "  x  y "]
    alone, together = pieces.Encoder(vocabulary), pieces.Encoder(vocabulary)
    one_by_one = [b"".join(alone[w] for w in vocabulary.words(t)) for t in made_up]
    assert together.encode(pa.array(made_up)).to_pylist() == [list(memoryview(f).cast("i")) for f in one_by_one]


def test_licence_statistics_and_spans():
    automaton, draw = licences.NoticeAutomaton(), random.Random(1)
    notices = [[automaton.words[w] for w in ALNUM.findall(low(t)) for w in [w.encode()]] for t in [*licences.NOTICES.values(), *licences.PHRASES]]
    stretches = {tuple(t[a:b]) for t in notices for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
    for _ in range(50):
        text = []
        while len(text) < 30:
            own = draw.choice(notices)
            text += own[(a := draw.randrange(len(own))) : a + draw.randint(1, 9)]
        longest = [max([n for n in range(1, i + 2) if tuple(text[i - n + 1 : i + 1]) in stretches], default=0) for i in range(len(text))]
        assert [n for _, n in automaton.stream(text)] == longest
    found = automaton.search(b"x " + licences.NOTICES["mit"].replace("Software", "Firmware", 3).encode() + b" CC-BY")
    assert [n[2] for n in found[2]] == ["mit"] and [p[1] for p in found[1]] == ["cc-by"]


def test_parts_with_names_made_from_titles_stay():
    parts = ['<h2 id="related-work">Related work</h2>', '<section id="social-policy">Policy.</section>', '<section id="share-of-votes">Votes.</section>', '<p id="navigation-by-stars">Stars.</p>']
    page = f"<article><p>{'A long paragraph of a made-up page. ' * 9}</p>{''.join(parts)}<section id=comments>Mine.</section><p class='ad box'>Buy.</p><div class=share-bar>Share</div></article>"
    assert page_text.main_text(page).split("\n\n")[1:] == ["Related work", "Policy.", "Votes.", "Stars."]


def test_page_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav>Menu</nav><div id=story><h1>Title</h1>
        <p>A long&nbsp;paragraph &amp; more text,<br>enough of it to count.</p><p>Short.</p></div>
        <div class="comments"><p>A reader's remark that is as long as a paragraph.</p></div><footer>End</footer></body></html>"""
    assert page_text.main_text(page) == "Title\n\nA long paragraph & more text, enough of it to count.\n\nShort."
    assert page_text.main_text("") == "" and page_text.main_text("<p>one &eacute;") == "one é"


@pytest.mark.parametrize("part", ["section", "blockquote", "ul", "table"])
def test_page_text_without_an_article_element_keeps_all_parts(part):
    inner = {"ul": "li", "table": "td"}.get(part, "p")
    long, short = ([f"{kind} sentence {i} of a made-up page, as long as a paragraph is." for i in range(n)] for kind, n in (("First", 12), ("Second", 3)))
    first = "".join(f"<{inner}>{t}</{inner}>" for t in long)
    second = "".join(f"<p>{t}</p>" for t in short)
    page = f"<body><nav>Menu</nav><div><h1>Title</h1><p>Intro.</p><{part}>{first}</{part}><section>{second}</section></div><footer>End</footer></body>"
    text = page_text.main_text(page)
    assert text.startswith("Title\n\nIntro.") and all(t in text for t in long + short) and "Menu" not in text and "End" not in text
    alone = page_text.main_text(page.replace(f"<section>{second}</section>", ""))
    assert alone.startswith("Title\n\nIntro.") and all(t in alone for t in long)


def test_preferences(spark):
    kind = "pair_id int, turn int, role string, text string"  # invented chats
    chosen = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "good"), (2, 0, "user", "same"), (None, 0, "user", "lost")]
    rejected = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "bad"), (2, 0, "user", "same")]
    got = preferences.preference_turns(spark.createDataFrame(chosen, kind), spark.createDataFrame(rejected, kind))
    assert sort(got.select("pair_id", "part", "turn", "body", "trained", "has_choice").collect()) == sort([
        (1, "prompt", 0, "hi <\\|end|><|end|>\n", False, True), (1, "chosen", 1, "good<|end|>\n", True, True),
        (1, "rejected", 1, "bad<|end|>\n", True, True), (2, "prompt", 0, "same<|end|>\n", False, False)])


def test_neighbours_agree_with_all_pairs(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 8)) * draw.uniform(0.5, 2, (300, 1))
    vectors[100:150] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    right = 0
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        expected = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        own = [r["id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert len(own) == 5
        right += len(set(own) & set(expected))
    assert right >= 0.9 * 75


def test_toxicity_sample_holds_different_texts(spark, monkeypatch):
    rows = [(f"made-up text {i}", i % 2) for i in range(60) for _ in range(1 + i // 2 % 3 * 20)]
    copies = collections.Counter(t for t, _ in rows)
    monkeypatch.setattr(toxicity, "train", lambda *drawn: drawn)
    texts, labels, weights = toxicity.train_on(
        spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id bigint, text string"),
        spark.createDataFrame([(i, k) for i, (_, k) in enumerate(rows)] + [(None, 1), (0, None)], "doc_id bigint, toxic int"),
        sample=10,
    )
    assert len(set(texts)) == 20 and labels.sum() == 10
    for label in (0, 1):
        own = labels == label
        assert weights[own].sum() == pytest.approx(sum(kind == label for _, kind in rows))
        beyond = weights[own] - [copies[t.decode()] for t, kept in zip(texts, own) if kept]
        assert beyond == pytest.approx(beyond[0])


def test_toxicity_on_held_out_documents(spark):
    sf = data_dir("sf0.1")
    network = toxicity.document_network(spark, sf)
    read = spark.read.parquet
    labels = read(os.path.join(sf, "labels.parquet")).where(toxicity.held_out()).select("doc_id", "toxic")
    docs = read(os.path.join(sf, "documents.parquet")).select("doc_id", "text").join(labels, "doc_id")
    rows = toxicity.score_texts(docs, network).select("doc.toxic", "score").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    assert np.mean(np.array(clean) < 0.5) > 0.95


def test_training_and_chunks_start_no_python_workers(spark, monkeypatch):
    """Workers stay after their work and hold memory that later steps need."""
    rows = [(i, f"text {i}", i % 2) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    empty, text = docs.where("false"), "ab\n日𝄞c" * 30
    long = spark.createDataFrame([("k", text)], "text_key string, text string")
    monkeypatch.setattr(toxicity, "train", lambda *drawn: drawn)
    monkeypatch.setattr(SparkContext, "parallelize", lambda *_: pytest.fail("rows go through Python workers"))
    assert sorted(toxicity.train_on(docs, docs)[0]) == [t.encode() for _, t, _ in rows]
    assert toxicity.train_on(empty, empty)[0] == []
    chunks = pieces._chunks(long, 50, 17)
    assert "MapInArrow" not in chunks._jdf.queryExecution().toString()
    assert sorted(map(tuple, chunks.collect())) == [("k", k, min(50, len(text) - 50 * k), text[50 * k : 50 * k + 66]) for k in range(4)]
