"""The text operators against brute-force versions, exact round trips and held-out labels.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
from html import escape
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import byte_cnn, host_reputation, order_minhash, packing, phrase_automata, pii_crf, queries, repeated_bytes, repetition, spaced_seeds, text_density
from vitrine.llm.components import components
from vitrine.session import build_session

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, id string, words string"


@pytest.fixture(scope="module")
def spark():
    yield build_session(master="local[4]", shuffle_partitions=4)


@pytest.fixture(scope="module")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Copies, near copies, shared passages, repeats, very short and very long texts, nulls."""
    base, shared = prose(1, 300), prose(2, 90)
    near = base.split()
    near[150] = "changed"
    return [None, "", " \n\t", "one", base, base, " ".join(near), prose(3, 80) + " " + shared + " " + prose(4, 60), shared + "\n" + prose(5, 70),
            "la " * 500, prose(6, 20000), "é€𝐨 " * 120, base + " " + base, None, ""]


@pytest.fixture(scope="module")
def documents(spark, odd_texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(odd_texts)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition_equals_a_count_by_hand(odd_texts):
    draw = random.Random(7)
    texts = odd_texts[:6] + ["".join(draw.choice(["a ", "b ", "é ", "\n", "#|", "a b a b a "]) for _ in range(draw.randint(0, 40))) for _ in range(300)]
    for text, got in zip(texts, repetition.measure(pa.array(texts)).to_pylist()):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got.values())[:5] == want


def test_packing_round_trip(spark, documents, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    pieces = packing.packed(packing.tokenised(documents, packing.vocabulary_path()), length=64).orderBy("sequence_id", "offset").collect()
    rebuilt, place = {}, 0
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == place
        place += p.length
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length and len(rebuilt.setdefault(p.doc_id, [])) == p.start
        rebuilt[p.doc_id] += ids
    for i, text in enumerate(odd_texts):
        assert rebuilt[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_near_duplicates_form_groups(documents):
    groups = {r.doc_id: r for r in order_minhash.near_duplicates(documents).collect()}
    assert len(groups) == 15
    assert {groups[i].group_id for i in (4, 5, 6)} == {4} and groups[5].copy_of == 4 and groups[6].copy_of == 6
    assert all(groups[i].group_id == i for i in (0, 1, 2, 3, 7, 8, 9, 10, 11, 12, 13, 14))


def test_copies_meet_through_an_original_in_their_middle(spark):
    """Each copy resembles the original, hardly any two copies resemble each other."""
    original, rng, texts = prose(50, 200).split(), random.Random(1), []
    for n in range(61):
        copy = list(original)
        for at in rng.sample(range(5, 195), 0 if n == 30 else 4):
            copy[at] = f"edit{n}x{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    alike = order_minhash.aligned_similarity(pa.array([texts[30]] * 61), pa.array(texts)) >= order_minhash.SIMILARITY
    groups = {r.doc_id: r.group_id for r in order_minhash.near_duplicates(docs).collect()}
    linked = {groups[i] for i in np.flatnonzero(alike).tolist()}
    assert alike.sum() > 40 and linked == {groups[30]}


def test_small_groups_stand_in_one_file_however_many_parts_a_shuffle_makes(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in settings}
    chains = spark.createDataFrame([(i, i + 1) for i in range(20) if i != 9], "a bigint, b bigint")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = components(chains)
        assert {r.id: r.component for r in found.collect()} == {i: 0 if i < 10 else 10 for i in range(21)}
        assert len(found.inputFiles()) == 1
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def test_substituted_benchmark_passages_are_found(spark):
    items = [(i, prose(100 + i, 30)) for i in range(8)] + [(8, None), (9, "too short")]
    changed = items[0][1].split()
    changed[7], changed[20] = "x", "y"
    texts = [prose(1, 50) + " " + " ".join(changed).upper() + ". " + prose(2, 9), prose(3, 400), None, "", items[1][1], items[1][1] + " " + items[2][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = spaced_seeds.leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (4, 1), (5, 1), (5, 2)}


def test_short_benchmark_items_are_found(spark):
    """Items of five and six words anywhere, shorter ones as whole documents, and scripts without spaces by character."""
    items = [(1, "Who wrote the first letter"), (2, "name all moons of planet mars"), (3, "the moon"), (4, "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"), (5, "")]
    texts = ["He asked who wrote the first letter, and why", "who wrote the last letter", "x name all moons of planet: mars", "The moon!", "the moon is far", "题为春眠不觉晓处处闻啼鸟夜来风雨声花落知多少的诗", "春天来了", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = spaced_seeds.leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (2, 2), (3, 3), (5, 4)]


def test_fixed_patterns_and_what_the_field_adds():
    text = "ring (415) 555-0134 or +1 (212) 555-0147, write a.b@x.example.org from 10.0.0.7, card 4111 1111 1111 1111, in 1998"
    fixed = [(pii_crf.KINDS[k], text[a:b]) for a, k, b in pii_crf.fixed_spans(text)]
    assert fixed == [("phone", "+1 (212) 555-0147"), ("email", "a.b@x.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    (added,) = pii_crf.found_spans([text], pii_crf.trained())
    assert ("phone", "(415) 555-0134") in [(pii_crf.KINDS[k], text[a:b]) for a, k, b in added]
    assert not any("1998" in text[a:b] for a, _, b in added)


def test_gradient_of_the_field_equals_finite_differences():
    rng = np.random.default_rng(4)
    labels = len(pii_crf.KINDS) * 2 + 1
    weights, moves, run, truth = rng.normal(size=(6, labels)), rng.normal(size=(labels, labels)), [[0, 3], [1], [2, 4, 5]], [1, 2, 0]
    _, errors, by_moves = pii_crf.likelihood(run, truth, weights, moves)

    def slope(table, place):
        ends = []
        for step in (1e-6, -1e-6):
            table[place] += step
            ends.append(pii_crf.likelihood(run, truth, weights, moves)[0])
            table[place] -= step
        return (ends[0] - ends[1]) / 2e-6

    for i in range(labels):
        assert slope(weights, (1, i)) == pytest.approx(errors[1][i], abs=1e-6)
        assert all(slope(moves, (i, j)) == pytest.approx(by_moves[i, j], abs=1e-6) for j in range(labels))


def test_passages_of_earlier_documents_go(documents, odd_texts):
    rows = {r.doc_id: r for r in phrase_automata.without_repeated_passages(documents).collect()}
    first = {}
    split = [WORD.findall(t or "") for t in odd_texts]
    for i, words in enumerate(split):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for i, words in enumerate(split):
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(k, k + 50)}
        assert (rows[i].n_removed, rows[i].kept) == (len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))


def test_byte_strings_that_stand_twice_go(documents, odd_texts):
    rows = {r.doc_id: r for r in repeated_bytes.without_repeated_bytes(documents).collect()}
    count, data = {}, [(t or "").encode() for t in odd_texts]
    for text in data:
        for k in range(len(text) - 399):
            count[text[k : k + 400]] = count.get(text[k : k + 400], 0) + 1
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, dtype=int)
        for k in range(len(text) - 399):
            if count[text[k : k + 400]] > 1:
                gone[k] += 1
                gone[k + 400] -= 1
        stay = np.cumsum(gone[:-1]) == 0
        assert rows[i].kept == np.frombuffer(text, dtype=np.uint8)[stay].tobytes()


def test_quality_is_learned_and_held_out(spark):
    draw, texts = random.Random(3), []
    for i in range(240):
        words = prose(i, draw.randint(20, 200))
        texts.append((words, 1.0) if i % 3 else (words.upper().replace(" ", "!! "), 0.0))
    model = byte_cnn.fitted([t for t, _ in texts[:180]], np.array([g for _, g in texts[:180]]))
    scores = byte_cnn.scores(pa.array([t for t, _ in texts[180:]] + [None, ""]), model)
    assert np.mean((scores[:-2] >= 0.5) == [g for _, g in texts[180:]]) > 0.95
    assert ((scores >= 0) & (scores <= 1)).all() and scores[-1] == scores[-2]


def test_rules_and_reputation_of_hosts(spark):
    urls = ["http://a.NET", None, "nothing", "x://B.example.net/en/1?x", "http://example.com/de/#a", "http://xexample.com/de/", "http://a.net/"]
    junk, prose, unknown = "win & win <now> " * 5, "plain words " * 8, "nobody has read this " * 4
    bad, good, unread = (f"<title>a</title><script>{'x' * 900}</script><p>{escape(text)}</p>" for text in (junk, prose, unknown))
    rows = [(i, u, good) for i, u in enumerate(urls)] + [(10 + i, "http://spam.test.com/x", bad) for i in range(40)] + [(60 + i, f"http://h{i % 4}.fine.com/", good) for i in range(80)]
    # One bad page says little about a host where most hosts have some, and unread pages say nothing.
    rows += [(400 + i, f"http://h{i % 8}.mixed.org/", bad if i % 3 else good) for i in range(80)]
    rows += [(200, "http://small.fine.com/", bad)] + [(210 + i, "http://spam.test.com/y", unread) for i in range(90)] + [(300, "http://new.org/", None)]
    documents = spark.createDataFrame([(1, f"short\n{junk}\nend"), (2, prose), (3, unknown), (4, None), (5, junk), (6, prose)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0, None), (2, 1, 0), (3, None, None), (4, 0, 0), (5, 1, 1), (6, 1, None), (9, 0, 0)], "doc_id bigint, quality int, toxic int")
    found = {r.page_id: r for r in host_reputation.judged_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), documents, labels).collect()}
    assert len(found) == len(rows)
    assert [found[i].rule for i in range(7)] == [None, None, None, "example.net/en/", "example.com/de/", None, "net/"]
    assert (found[3].host, found[3].path, found[1].host, found[4].verdict) == ("b.example.net", "/en/1", "", "block")
    assert {found[i].verdict for i in (10, 210)} == {"block"} and {found[i].verdict for i in (60, 200, 300)} == {"allow"}


def test_main_text_leaves_out_what_surrounds_it():
    html = """<title>t</title><nav><a href=1>Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p>First <b>long
      line of text<br><p>Second line, also long.</p><div class="comments">me too</div><script>var t="</p>"</script></article><footer>&copy; x</footer>"""
    assert text_density.main_text(html) == "A & B\nFirst long line of text\nSecond line, also long."
    assert text_density.main_text(None) == text_density.main_text("<nav>a</nav>") == ""
    assert text_density.main_text("<div>" * 3000 + "deep text") == "deep text"


@pytest.mark.parametrize("sizes", [(5, 5), (8, 3), (3, 8, 1)])
@pytest.mark.parametrize("outer, inner", [("article", "section"), ("div", "div")])
def test_main_text_keeps_all_sections(sizes, outer, inner):
    parts = [[prose(100 * n + i, 60) for i in range(size)] for n, size in enumerate(sizes)]
    sections = "".join(f"<{inner}><h2>Part {n}</h2>" + "".join(f"<p>{p}</p>" for p in part) + f"</{inner}>" for n, part in enumerate(parts))
    links = "".join(f"<li><a href=/{i}>page {i}</a></li>" for i in range(9))
    html = f"<body><nav>{links}</nav><{outer}><h1>Title</h1>{sections}</{outer}><div><ul>{links}</ul></div><footer>x</footer></body>"
    wanted = ["Title", *(line for n, part in enumerate(parts) for line in (f"Part {n}", *part))]
    assert text_density.main_text(html).split("\n") == wanted


def test_main_text_keeps_what_stands_around_a_dense_part():
    long = [prose(i, 80) for i in range(6)]
    page = f"<article><h1>Title</h1><div>{''.join(f'<p>{p}</p>' for p in long)}</div><p>The end.</p></article>"
    assert text_density.main_text(page).split("\n") == ["Title", *long, "The end."]
    loose = f"<div>{prose(7, 300)}<div>{''.join(f'<p>{p}</p>' for p in long)}</div></div>"
    assert text_density.main_text(loose).split("\n") == [prose(7, 300), *long]


@pytest.mark.parametrize("outer", ['div class="post social-science"', 'div class="post share"', 'div id="header-compression"', 'section id="search"'])
def test_names_of_subjects_do_not_drop_an_article(outer):
    long = [prose(i, 60) for i in range(4)]
    page = f"""<title>Site</title><{outer}><h1>Title</h1><p>{long[0]}</p><h2 id="related-work">Related</h2><p>{long[1]}</p></{outer.split()[0]}>
      <div class="comment-list"><p>{long[2]}</p></div><div id="comments"><article><p>{long[3]}</p></article></div>"""
    assert text_density.main_text(page).split("\n") == ["Title", long[0], "Related", long[1]]


def test_lists_of_links_in_an_article_stay():
    long = [prose(i, 60) for i in range(3)]
    links = "".join(f"<li><a href=/{i}>source {i}</a></li>" for i in range(4))
    page = f"<ul>{links}</ul><article><h1>Title</h1><p>{long[0]}</p><ul>{links}</ul><p><a href=/x>All of this line is a link</a></p><p>{long[1]}</p></article><ul>{links}</ul>"
    assert text_density.main_text(page).split("\n") == ["Title", long[0], *(f"source {i}" for i in range(4)), "All of this line is a link", long[1]]


@pytest.mark.parametrize("tangle", ["</b>", "</p>", "<hr>", "<li>", "</i><b>"])
def test_long_tangled_pages_take_time_in_proportion(tangle):
    def seconds(n):
        page = "<p><div>" + "<span>" * n + tangle * n + "text that is read"
        start = time.process_time()
        assert text_density.main_text(page) == "text that is read"
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 5


def test_empty_tables_give_no_rows(spark):
    none = empty(spark)
    assert order_minhash.near_duplicates(none).count() == 0
    assert packing.packed(packing.tokenised(none, packing.vocabulary_path())).count() == 0
    assert phrase_automata.without_repeated_passages(none).count() == 0
    assert repeated_bytes.without_repeated_bytes(none).count() == 0
    assert spaced_seeds.leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert pii_crf.inspected(none).count() == repetition.measured_documents(none).count() == 0
    assert text_density.extracted(none, "text").isEmpty()
    assert host_reputation.judged_pages(none.selectExpr("doc_id page_id", "text url", "text html"), none, none.selectExpr("doc_id", "1 quality", "0 toxic")).count() == 0


def test_pipeline_keeps_columns_and_masks_personal_data(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("repetition", F.lit(1)).withColumn("personal_data", F.lit(2))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    masked = corpus_pipeline.personal_data(spark, spark.createDataFrame([(1, "ip 10.0.0.7 end", 15)], "doc_id bigint, text string, n_chars bigint"), small_dir)
    assert masked.first() == (1, "ip [IP] end", 11)


def test_every_document_gets_a_score(spark, small_dir):
    rows = queries.quality_scores(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert hashlib.sha256(b"").hexdigest() == queries.repeated_passages_removed(spark, small_dir).where("n_words = n_removed").first().kept_sha256
