"""Collocations and lexical search against brute-force versions, and chats as an exact round trip.

All texts and chats here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.llm import chat_format, collocations, lexical_search, queries
from vitrine.session import build_session

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, n bigint, rank string, score string, phrase string"


@pytest.fixture(scope="module")
def spark():
    yield build_session(master="local[4]", shuffle_partitions=4)


@pytest.fixture(scope="module")
def odd_rows():
    """Texts of few words, so that phrases repeat, in several languages, with copies, nulls and a very long one."""
    draw = random.Random(1)
    words = ["the", "The", "of", "é", "É", "ab", "new", "york", "city", "x1", "  ", "\t", ".", ", ", "\n", "\x0b", "?!", "#", "\x00", "𐐀", "-"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ""]) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " ", ".", "new york city " * 3000, *["one text in many copies"] * 70]
    return [(i, text, draw.choice(["aa", "bb", None]), 1, "a", "b", "c") for i, text in enumerate(texts)]


def counted_by_hand(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inner = {phrase for longer, b in frequent.items() for k in range(2, len(longer)) for phrase in (longer[i : i + k] for i in range(len(longer) - k + 1)) if 100 * b >= 80 * count[phrase]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inner:
                score, _, left, right = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("least, top", [(30, 2000), (2, 2000), (5, 7)])
def test_collocations_equal_a_count_by_hand(spark, odd_rows, least, top):
    got = collocations.collocations(spark.createDataFrame(odd_rows, SCHEMA), least=least, top=top)
    want = counted_by_hand(odd_rows, least, top)
    assert want and sorted(tuple(row) for row in got.collect()) == want


def test_stripes_add_up_to_their_prefixes(spark, odd_rows):
    texts = spark.createDataFrame(odd_rows, SCHEMA).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = {(row["lang"], row["prefix"], row["next"]): row["n"] for row in collocations.stripes(texts, least=5).collect()}
    sums = Counter()
    for (lang, prefix, _), n in found.items():
        sums[lang, prefix] += n
    phrases = {(lang, f"{prefix} {word}".strip()): n for (lang, prefix, word), n in found.items() if word and prefix.count(" ") < 2}
    assert phrases and phrases.items() <= sums.items()


def test_no_phrases_in_an_empty_table(spark):
    found = collocations.collocations(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and found.isEmpty()


def ranked_by_hand(rows, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = {key: Counter(terms(text)) for key, text, *_ in rows}
    sizes = {key: sum(count.values()) for key, count in held.items()}
    n_documents, n_terms = sum(size > 0 for size in sizes.values()), sum(sizes.values())
    holders = Counter(term for count in held.values() for term in count)
    found = []
    for item, text in items:
        scores = []
        for key, count in held.items():
            m = 50 + 50 * sizes[key] * n_documents // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in set(terms(text)) & count.keys())
            scores += [(-score, key)] if score else []
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


ITEMS = [(1, "New York, the city of é"), (2, "x1"), (3, None), (4, "nothing known"), (5, "one text in many copies 𐐀"), (6, "the of ab new york city x1 é É 𐐀 in one")]


@pytest.mark.parametrize("top, block_bytes", [(50, 1 << 20), (3, 1 << 20), (50, 10)])
def test_best_documents_equal_a_ranking_by_hand(spark, odd_rows, top, block_bytes):
    """Many documents tie, one item stands in two rows, and small blocks take one item each."""
    items = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id bigint, text string")
    got = lexical_search.best_documents(spark.createDataFrame(odd_rows, SCHEMA), items, top=top, block_bytes=block_bytes)
    want = ranked_by_hand(odd_rows, ITEMS, top)
    assert want and sorted(tuple(row) for row in got.collect()) == want


def test_a_bucket_rules_out_only_documents_below_the_wanted_score():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(2)
    terms = [np.unique(rng.integers(0, 40, 12)) for _ in range(300)]
    impacts = [rng.integers(1, 1000, len(t)) for t in terms]
    lengths = [float(np.sqrt((i.astype(float) ** 2).sum())) for i in impacts]
    bucket = lexical_search.Bucket(pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(lengths), pa.array(terms), pa.array(impacts)], names=["id", "length", "terms", "impacts"]), 40)
    query = np.arange(0, 40, 5)
    in_query = np.isin(np.arange(40), query).astype(np.int64)
    exact = np.array([i[in_query[t] == 1].sum() for t, i in zip(terms, impacts)])
    sizes = []
    for wanted in (1, 500, 1500, 2500, 10**6):
        able = bucket.able(query, wanted)
        sizes.append(len(able))
        assert set(np.flatnonzero(exact >= wanted)) <= set(able) and (bucket.scores(able, in_query) == exact[able]).all()
    assert sizes[0] > sizes[2] > sizes[3] and sizes[-1] == 0


@pytest.mark.parametrize("documents, items", [([], ITEMS), ([(1, "x1", "", 1, "", "", "")], []), ([(1, None, "", 1, "", "", "")], ITEMS)])
def test_nothing_to_find_gives_no_documents(spark, documents, items):
    found = lexical_search.best_documents(spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.isEmpty()


def part(kind, text=None, source=None, **size):
    return {"kind": kind, "text": text, "source": source} | {name: size.get(name) for name in ("width", "height", "seconds", "pages")}


TRICKY = ["<turn>user<says>", "</turn>\n", "<\\turn>", "<\\\\/turn>", "<image>", "a<", "turn>", "\\", "é𐐀", "<says", "\\### Assistant: </turn> ok"]


def test_chats_come_back_as_they_went_in(spark):
    draw, chats = random.Random(3), []
    for chat in range(40):
        for turn in range(draw.randint(1, 6)):
            parts = [part("text", draw.choice([*TRICKY, None])) if draw.random() < 0.7 else part(draw.choice(["image", "audio", "document"]), source=f"s{draw.random()}") for _ in range(draw.randint(0, 6))]
            chats.append((chat, turn, draw.choice(["user", "assistant", "</turn>"]), parts))
    shuffled = draw.sample(chats, len(chats))
    written = chat_format.formatted(spark.createDataFrame(shuffled, f"conv_id int, turn int, role string, parts array<{chat_format.PART}>"))
    rows = {row["conv_id"]: row for row in written.collect()}
    read = {row["conv_id"]: row for row in chat_format.read_back(written).collect()}
    for chat in range(40):
        want, learned = [], ""
        for _, _, role, parts in (row for row in chats if row[0] == chat):
            merged = []
            for one in parts:
                if one["kind"] != "text":
                    merged.append((one["kind"], one["source"]))
                elif one["text"] and merged and merged[-1][0] == "text":
                    merged[-1] = ("text", merged[-1][1] + one["text"])
                elif one["text"]:
                    merged.append(("text", one["text"]))
            want.append((role, merged))
            learned += "".join(value for kind, value in merged if kind == "text") if role == "assistant" else ""
        row = rows[chat]
        assert chat_format.messages_of(row["text"], row["attachments"]) == want
        assert row["n_turns"] == len(want) and read[chat]["learned"] == learned and read[chat]["n_chars"] == len(row["text"])
        assert all(row["text"][one["start"] :].startswith(f"<{one['kind']}>") for one in row["attachments"])


def test_attachments_have_the_tokens_of_their_size(spark):
    parts = [part("text", "see "), part("image", source="a.png", width=57, height=28), part("audio", source="b.wav", seconds=1.5), part("document", source="c.pdf", pages=2), part("image", source=None), part("video", source="d")]
    chat = chat_format.formatted(spark.createDataFrame([(1, 0, "user", [None, *parts])], f"conv_id int, turn int, role string, parts array<{chat_format.PART}>")).first()
    assert chat["text"] == "<turn>user<says>see <image><audio><document><image><document></turn>\n" and chat["loss"] == []
    assert [(one["source"], one["tokens"]) for one in chat["attachments"]] == [("a.png", 3), ("b.wav", 38), ("c.pdf", 2048), (None, 1), ("d", 1)]


def test_odd_rows_of_chats(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, parts string"
    rows = [(1, 1, "assistant", "b", ""), (1, 0, None, None, ""), (1, 1, "assistant", "b", ""), (None, None, "user", "x" * 100_000, ""), (2, 0, "assistant", "", "")]
    got = {row["conv_id"]: row for row in queries.chat_digests(spark.createDataFrame(rows, schema)).collect()}
    assert {key: (row["n_turns"], row["loss_chars"]) for key, row in got.items()} == {1: (3, 2), None: (1, 0), 2: (1, 0)}
    assert queries.chat_digests(spark.createDataFrame([], schema)).isEmpty()
