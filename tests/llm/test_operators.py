"""Each operator against a plain version of it, an exact round trip or held-out accuracy; all texts are made up."""

from __future__ import annotations

import gzip
import os
import random
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from isotherm.llm import archives, chat_format, html_text, near_duplicates, packing, quality_classifier, quality_rules, queries, sharding, toxicity
from isotherm.llm.decontamination import contamination
from isotherm.llm.storage import stored
from isotherm.llm.substring_dedup import cut_repeats

ODD = [None, "", " \n\t ", "one", "two words", "\n\n", "é è", "a" * 5000]


def made_up(seed: int, count: int = 60) -> list[tuple]:
    """Texts over few words, with copies, edited copies, periodic stretches and shared passages."""
    draw = random.Random(seed)
    vocabulary = ["a", "b", "The", "the", "x1", "é", "word,", "…", "longer-word"] + [f"w{i}" for i in range(300)]
    shared = [" ".join(draw.choices(vocabulary, k=draw.randint(30, 70))) for _ in range(4)]
    texts = list(ODD)
    for _ in range(count):
        kind = draw.random()
        if kind < 0.2:
            texts.append(draw.choice(texts))
        elif kind < 0.45:
            words = (draw.choice(texts) or "none").split() or ["none"]
            for _ in range(draw.randint(1, 4)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
        elif kind < 0.55:
            texts.append(" ".join(draw.choices(vocabulary, k=draw.randint(1, 3)) * draw.randint(10, 60)))
        else:
            parts = [" ".join(draw.choices(vocabulary, k=draw.randint(5, 120))), draw.choice(shared), " ".join(draw.choices(vocabulary, k=20))]
            texts.append("\n".join(parts[: draw.randint(1, 3)]))
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]


def same(got, expected) -> None:
    assert Counter(map(tuple, got)) == Counter(map(tuple, expected))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats(spark, seed):
    rows = made_up(seed, 150)
    got = cut_repeats(frame(spark, rows), 35).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    same(got, plain.repeats(rows, 35))


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80), (1, 80)])
def test_near_duplicates(spark, size, percent):
    rows = made_up(size, 150)
    got = near_duplicates.near_duplicates(frame(spark, rows), size, percent)
    same(got.select("doc_id", "n_shingles", "component_id", "kept").collect(), plain.near_duplicates(rows, size, percent))


def test_low_similarities_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.near_duplicates(frame(spark, []), percent=50)


def test_near_duplicates_of_one_template(spark):
    """Many edits of one text, most of them linked neither to it nor to each other."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    rows = [(0, " ".join(base))]
    for i in range(1, 160):
        words = list(base)
        for _ in range(draw.randint(1, 5)):
            del words[draw.randrange(len(words))]
        rows.append((i, " ".join(words)))
    got = near_duplicates.near_duplicates(frame(spark, rows)).select("doc_id", "n_shingles", "component_id", "kept")
    same(got.collect(), plain.near_duplicates(rows, 3, 85))


def test_contamination(spark):
    rows = made_up(7, 80)
    items = [(f"i{i}", " ".join((t or "").split()[2:30])) for i, t in rows[10:40]] + [("short", "x1 b"), ("one", "w7"), ("none", None), ("i12", "w1 w2 w3")]
    got = contamination(frame(spark, rows), spark.createDataFrame(items, "item_id string, text string"))
    got = [(r.doc_id, r.n_words, r.n_hit, len(r["items"]), plain.sha(",".join(r["items"])), r.n_hit > 0) for r in got.collect()]
    same(got, plain.contamination(rows, items, 10))


def test_short_items_do_not_cost_documents(spark, tmp_path):
    question = "which of these nine words is the longest one"
    items = [(1, "yes"), (2, "The answer"), (3, question), (4, None), (5, "- - - - - - - - - yes")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = frame(spark, [(1, "Yes, the answer is here."), (2, f"Tell me: {question}?"), (3, "Nothing.")])
    assert sorted(r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()) == [1, 3]


def test_packing(spark):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows = made_up(9) + [(900, "It's, 'twas: don't! U.S.A. ȩ́, ≠ 3,5 <|endoftext|>x <|ENDOFTEXT|> İ ẞ")]
    pieces = packing.pack(frame(spark, rows), length=64).orderBy("sequence_id", "offset").collect()
    ids = {doc: [*model.encode(text or "", add_special_tokens=False).ids, 1] for doc, text in rows}
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.doc_id][p.start : p.start + p.length] and p.doc_tokens == len(ids[p.doc_id])
    places = [p.sequence_id * 64 + p.offset for p in pieces]
    assert places == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
    assert sum(p.length for p in pieces) == sum(len(ids[doc]) for doc, _ in rows)


def test_sharding(spark):
    rows = made_up(11, 400)
    placed, table = sharding.shard(frame(spark, rows), 4)
    placed = placed.collect()
    same([(r.doc_id, r["size"], r.text_crc32) for r in placed], [(d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in rows])
    for s in range(4):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    load = Counter()
    for r in placed:
        load[r.shard] += r["size"]
    assert max(load.values()) - min(load.values()) <= 10
    assert table.groupBy("version").count().collect() and table.count() == 2 * sharding.SLOTS


def test_sharding_starts_from_the_earlier_map(spark):
    rows = made_up(11, 400)
    _, first = sharding.shard(frame(spark, rows), 4)
    again, same_map = sharding.shard(frame(spark, rows), 4, first)
    _, grown = sharding.shard(frame(spark, rows + [(10_000 + i, f"new text {i} " * 9) for i in range(40)]), 4, same_map)
    maps = {}
    for r in grown.collect():
        maps.setdefault(r.version, {})[r.virtual_slot] = r.shard
    assert sorted(maps) == [1, 2, 3, 4] and all(len(m) == sharding.SLOTS for m in maps.values())
    assert maps[3] == maps[2] and {r.virtual_slot: r.shard for r in again.collect()}.items() <= maps[2].items()
    _, fresh = sharding.shard(frame(spark, rows + [(10_000 + i, f"new text {i} " * 9) for i in range(40)]), 4)
    dealt = {r.virtual_slot: r.shard for r in fresh.where("version = 2").collect()}
    moved, moved_afresh = (sum(m[s] != maps[2][s] for s in m) for m in (maps[4], dealt))
    print("MOVED", moved, moved_afresh)
    assert moved < moved_afresh


def test_quality_rules(spark):
    rows = made_up(13)
    docs = frame(spark, rows).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "s"))
    got = quality_rules.judged(quality_rules.measured(docs)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    same([(r.doc_id, *(r[n] for n in names)) for r in got], [(d, *plain.measures(t)) for d, t in rows])
    assert not any(r.kept and r.base_failed for r in got)


def test_hosts_decide_on_single_breaches(spark):
    """The same breach goes on a host that is full of them, and stays on a clean one."""
    clean, breach = " ".join(f"word{i}" for i in range(30)), " ".join(f"##word{i}" for i in range(30))
    rows = [("bad", breach)] * 30 + [("bad", clean)] * 30 + [("good", clean)] * 200 + [("good", breach)]
    kept = quality_rules.judged(quality_rules.measured(spark.createDataFrame(rows, "source string, text string"))).where("kept")
    assert {(r.source, r.n_symbols > 0): r["count"] for r in kept.groupBy("source", "n_symbols").count().collect()} == {("bad", False): 30, ("good", False): 200, ("good", True): 1}


def test_clear_breaches_go_on_every_host(spark):
    """Junk made for the test: 4 % on a large, clean host, below the rate at which slight breaches count."""
    clean = " ".join(f"word{i}" for i in range(30))
    junk = {"symbols": " ".join(f"word{i}###" for i in range(30)), "lines": "\n".join([f"w{i} x{i} y{i} z{i}" for i in range(4)] * 2 + [clean]), "long": " ".join("x" * 200 + str(i) for i in range(30)), "short": " ".join("abcdefghijklmnopqrstuvwxyz")}
    rows = [("s", "clean", clean)] * 384 + [("s", k, t) for k, t in junk.items() for _ in range(4)]
    df = spark.createDataFrame(rows, "source string, kind string, text string")
    got = quality_rules.judged(stored(quality_rules.measured(df), "measures")).where("kept").groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in got} == {"clean": 384}


def test_quality_classifier_on_unseen_texts(spark):
    draw = random.Random(3)

    def text(good: bool) -> str:
        words = ["".join(draw.choices("etaoinshr" if good else "ETAOIN#$%!", k=draw.randint(2, 8))) for _ in range(30)]
        return " ".join(words)

    rows = [(i, i % 3 > 0, text(i % 3 > 0), f"s{i % 5}", None) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, good boolean, text string, source string, lang string")
    model = quality_classifier.train(df.where("doc_id < 300"))
    got = quality_classifier.classified(df.where("doc_id >= 300"), model).collect()
    assert len(got) == 300 and sum(r.good == r.kept for r in got) >= 295
    empty = quality_classifier.classified(df.where("false"), model)
    assert empty.count() == 0


def test_quality_classifier_sees_repeated_words(spark):
    """The same words in good and bad texts; only the bad ones stammer."""
    draw = random.Random(4)

    def text(good: bool) -> str:
        words = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(30)]
        return " ".join(words if good else [w for w in words[:5] for _ in range(6)])

    rows = [(i, i % 3 > 0, text(i % 3 > 0), f"s{i % 5}", None) for i in range(300)]
    rows += [(300 + i, None, t, None, None) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id long, good boolean, text string, source string, lang string")
    got = quality_classifier.classified(df.where("doc_id >= 150"), quality_classifier.train(df.where("doc_id < 150"))).collect()
    assert len(got) == 150 + len(ODD) and all(r.good == r.kept for r in got if r.good is not None)


def test_few_words_make_a_long_text_toxic(spark):
    """Made-up insults, one or two in long texts; half of the texts are unseen."""
    draw = random.Random(6)

    def text(toxic: bool) -> str:
        words = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(400)]
        for _ in range(toxic * draw.randint(1, 2)):
            words[draw.randrange(400)] = draw.choice(["Zounderkite", "muckspout!", "gnashgab"])
        return " ".join(words)

    rows = [(i, i % 4 == 0, text(i % 4 == 0)) for i in range(800)] + [(800 + i, None, t) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id long, label boolean, text string")
    model = toxicity.train(df.where("doc_id < 400").withColumnRenamed("label", "toxic"))
    got = toxicity.judged(df.where("doc_id >= 400"), model).collect()
    assert len(got) == 400 + len(ODD) and all(r.toxic == bool(r.label) for r in got)
    nothing = toxicity.train(df.where("false").withColumnRenamed("label", "toxic"))
    assert toxicity.judged(df, nothing).count() == len(rows)


def test_archives(spark, tmp_path):
    """Records of both versions, with line feeds inside payloads, survive the way to WARC and back."""
    long = b"same " * 300
    payloads = [long, b"short", long, b"a\r\n\r\nWARC/1.1\r\n\r\n\xff\x00", b"", long, b"short"]
    files = []
    for version, fields in ((1, b"URL IP-address Archive-date Content-type Archive-length"), (2, b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length")):
        about = b"%d 0 test\n%s\n\n" % (version, fields)
        out = b"filedesc://a 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about
        for i, p in enumerate(payloads):
            body = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n" % len(p) + p
            more = b" 200 - - 0 f" if version == 2 else b""
            out += b"http://h/%d 192.0.2.1 2020010100000%d text/html%s %d\n" % (i, i, more, len(body)) + body + b"\n"
        files.append((f"v{version}", bytearray(gzip.compress(out[:500]) + gzip.compress(out[500:]) if version == 2 else out)))
    records = archives.read_arc(spark.createDataFrame(files, "name string, content binary"))
    archives.write_warc(records, str(tmp_path / "warc"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    assert Counter(r.payload_bytes for r in got) == Counter(len(p) for p in payloads * 2)
    assert Counter(r.record_type for r in got) == {"response": 9, "revisit": 5}
    assert {bytes(r.payload) for r in got if r.payload is not None} == set(payloads)
    first = next(r for r in got if r.record_type == "response" and r.payload_bytes == len(long))
    assert {r.refers_to for r in got if r.record_type == "revisit"} == {first.record_id} and first.date == "2020-01-01T00:00:05Z"


def test_archives_that_are_cut_off():
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n\n"
    whole = b"filedesc://a 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about + b"http://h/1 192.0.2.1 20200101 text/html 5\nfirst\nhttp://h/2 192.0.2.1 20200101 text/html 6\nsecond\n"
    for end in range(len(whole) + 1):
        found = [r["payload"] for r in archives.arc_records("a", whole[:end])]
        assert found in ([], [b"first"[: len(f)] for f in found[:1]], [b"first", b"second"[: len(found[-1])]] if found else [])
    packed = gzip.compress(whole)
    assert [r["payload"] for r in archives.arc_records("a", packed)] == [b"first", b"second"]
    assert len(list(archives.arc_records("a", packed[:-12]))) <= 2 and not list(archives.arc_records("a", b""))


def test_equal_small_payloads_are_all_responses(spark, tmp_path):
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n\n"
    out = b"filedesc://a 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about + b"".join(b"http://h/%d 192.0.2.1 20200101 text/html 4\ntiny\n" % i for i in range(300))
    archives.write_warc(archives.read_arc(spark.createDataFrame([("a", bytearray(out))], "name string, content binary")), str(tmp_path / "warc"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    assert len(got) == 300 and {(r.record_type, bytes(r.payload)) for r in got} == {("response", b"tiny")}


def test_warc_files_with_a_member_for_each_record():
    """As other tools write them; made up for the test."""
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for data in (gzip.compress(record) * 3, gzip.compress(record * 3), record * 3):
        assert [block for _, block in archives.warc_records(data)] == [b"abc"] * 3


def plain_branches(messages: list[tuple]) -> dict:
    """The best conversation of each conv_id, by walking up from every leaf."""
    by_id = {m[1]: m for m in messages}
    parents, best = {m[2] for m in messages}, {}
    for m in messages:
        path, seen = [m], {m[1]}
        while path[-1][2] in by_id and path[-1][2] not in seen:
            path.append(by_id[path[-1][2]])
            seen.add(path[-1][1])
        if m[1] not in parents and path[-1][2] not in by_id:
            rank = (-sum(p[5] for p in path), m[1])
            if rank < best.get(m[0], (rank[0] + 1,))[:2]:
                best[m[0]] = (*rank, [(p[3], p[4]) for p in path[::-1]])
    return {conv: found[2] for conv, found in best.items()}


def test_reply_trees_equal_a_plain_walk(spark):
    """Random trees, a chain of 70, ties in score, and messages that hang on circles."""
    draw = random.Random(12)
    rows = [(i // 20, i, draw.choice([None, *range(i // 20 * 20, i)][-8:]) if i % 20 else None, draw.choice(["user", "assistant"]), f"text {i}", float(draw.randint(0, 3))) for i in range(400)]
    rows += [(50, 1000 + i, 999 + i if i else None, "user", str(i), 0.0) for i in range(70)]
    rows += [(60, 2000, 2002, "user", "a", 0.0), (60, 2001, 2000, "user", "b", 0.0), (60, 2002, 2001, "user", "c", 0.0)] + [(60, 2003 + i, 2002 + i, "user", "hangs", 9.0) for i in range(9)]
    df = chat_format.formatted(spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double"))
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in df.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == plain_branches(rows) and len(got) == 21 and len(got[50]) == 70


def test_turns_with_equal_numbers_follow_by_role_and_text(spark):
    turns = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "assistant", "z"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, None, None, None)]
    df = chat_format.formatted(chat_format.linear_messages(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")))
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in df.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {1: [("assistant", "z"), ("user", "a"), ("user", "b"), ("user", "a"), ("user", "a")], 2: [("", "")]}
    assert chat_format.formatted(chat_format.linear_messages(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


def test_sites_decide_on_equal_texts(spark):
    """Rates against plain shrinkage; a text without evidence follows its site, one on a new site the rest."""
    draw = random.Random(9)
    text = lambda good: " ".join("".join(draw.choices("etaoinshr" if good else "ETAOIN#$%!", k=5)) for _ in range(30))
    rows = [(i, i % 2 == 0, text(i % 2 == 0), "good" if i % 2 == 0 else "bad", f"p{i % 3}") for i in range(400)]
    rows += [(900, None, "", "good", "p0"), (901, None, "", "bad", "p0"), (902, None, "", "new", None)]
    df = spark.createDataFrame(rows, "doc_id long, good boolean, text string, source string, lang string")
    got = {r.doc_id: r for r in quality_classifier.classified(df, quality_classifier.train(df)).collect()}
    assert got[900].kept and not got[901].kept
    mean = sum(r.p_text for r in got.values()) / len(got)
    assert abs(got[902].p_part - mean) < 1e-9  # the only document of its site has no others to go by

    def weight(keys):
        sites = {}
        for r in got.values():
            sites.setdefault(tuple(r[k] for k in keys), []).append(r.p_text)
        n, k = len(got), len(sites)
        inside = sum(sum(x * x for x in v) - sum(v) ** 2 / len(v) for v in sites.values()) / (n - k)
        between = (sum(sum(v) ** 2 / len(v) for v in sites.values()) - sum(map(sum, sites.values())) ** 2 / n - (k - 1) * inside) / (n - sum(len(v) ** 2 for v in sites.values()) / n)
        low, high = quality_classifier.PRIOR_DOCUMENTS
        return sites, min(max(inside / between, low), high) if between > 0 else high

    (hosts, above), (parts, below) = weight(["source"]), weight(["source", "lang"])
    for r in got.values():
        host, part = hosts[r.source,], parts[r.source, r.lang]
        p_host = (sum(host) - r.p_text + mean * above) / (len(host) - 1 + above)
        p_part = (sum(part) - r.p_text + p_host * below) / (len(part) - 1 + below)
        assert abs(r.p_host - p_host) < 1e-9 and abs(r.p_part - p_part) < 1e-9


def test_extra_columns_and_line_breaks_pass_the_pipeline(spark, tmp_path):
    """A passage goes from the middle of a text with paragraphs; columns with names of results stay as they are."""
    word = lambda k, i: f"word{k}x{i}"
    own = [[" ".join(word(k * 10 + p, i) for i in range(30)) for p in range(3)] for k in range(3)]
    shared = " ".join(f"shared{i}" for i in range(60))
    texts = [f"{o[0]}\n\n{o[1]}\n{shared}\n\n  {o[2]}\n" for o in own[:2]] + ["\n".join(own[2])]
    names = ["n_words", "ids", "items", "blocks", "task", "kept", "_row"]
    rows = [(i, t, "en", "s", len(t), *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "nothing of this is in any of these texts at all")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stored(stage(spark, docs, str(tmp_path)), "stage"), docs
        assert docs.columns == before.columns, name
    cut = [f"{o[0]}\n\n{o[1]}\n{o[2]}\n" for o in own[:2]] + texts[2:]
    same([tuple(r) for r in docs.collect()], [(i, t, "en", "s", len(t), *[f"{n}{i}" for n in names]) for i, t in enumerate(cut)])
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.count_distinct("doc_id")).first()[0] == 3


def test_reply_tree(spark):
    """The better branch of a tree, with texts full of markers and backslashes."""
    nasty = ["<|end|>", "\\<|turn|>\\", "<\\|x|> \\\\", "</s>[INST] ok", None]
    rows = [(1, 1, None, "user", nasty[0], 0.0), (1, 2, 1, "assistant", nasty[1], 1.0), (1, 3, 1, "assistant", "no", 0.5), (1, 4, 2, "user", nasty[2], 0.0),
            (1, 5, 4, "assistant", nasty[3], 0.0), (1, 6, 4, "assistant", "worse", -1.0), (2, 7, 99, "assistant", nasty[4], None), (3, 8, 9, "user", "circle", 0.0), (3, 9, 8, "user", "circle", 0.0)]
    df = chat_format.formatted(spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double"))
    got = {r.conv_id: r for r in df.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert set(got) == {1, 2}
    assert [(t.role, t.text) for t in got[1].turns] == [("user", nasty[0]), ("assistant", nasty[1]), ("user", nasty[2]), ("assistant", nasty[3])]
    assert got[1].learned == nasty[1] + nasty[3] and got[2].learned == "" and got[2].n_turns == 1


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><a href=/>Home</a></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
    <div class="cookie-notice">We use cookies on this site.</div><div id=main><h1>Head &amp; line</h1><section><p>First   paragraph,
    long enough.<p>Second <a href=x>linked</a> one.</section><section><p>Short.</section><form><input>Sign up</form><ul><li>point</li></ul></div>
    <aside>More stories from us</aside><div class="comments"><p>A reader's long remark about all of this.</p></div><footer>&copy; us</footer><script>var a="<p>no</p>"</script>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst paragraph, long enough.\n\nSecond linked one.\n\nShort.\n\npoint"
    assert [html_text.main_text(x) for x in (None, "", "plain &lt;text", "<p>")] == ["", "", "plain <text", ""]
    assert html_text.main_text("<div>" * 20000 + "deep") == "deep"


@pytest.mark.parametrize("page", [
    '<body><div class="content with-sidebar">{}<div class="sidebar">More</div></div>',
    '<body><div id="no-comments">{}</div>',
    '<body><div class="page widget"><h1></h1>{}</div><div class="widget">More</div>',
    "<body><form action=/>{}</form>",
    "<html><head><title>T</title><body>{}",
    "<head><meta charset=utf-8><title>T</title>{}",
    '<body><h1></h1>{}<div class="comments">' + "<p>A long remark of a reader.</p>" * 50 + "</div>",
    '<body><article>{}</article><div class="ad">' + "Buy this. " * 50 + "</div>",
])
def test_marks_do_not_lose_the_article(page):
    article = "<p>First paragraph, long enough to be one.</p><p>Second paragraph, about as long.</p>"
    assert html_text.main_text(page.format(article)) == "First paragraph, long enough to be one.\n\nSecond paragraph, about as long."


@pytest.mark.parametrize("page", [
    "<body><div>{}</div><div class=x1>Buy now</div><div><span>Login</span> <span>Help</span> <span>Shop</span></div>",
    "<body><div class=x1>Our site uses small files.</div><div><div>{}</div></div><div><div><i>9</i> <i>May</i></div></div>",
    "<body><div class=x1>Our site uses small files.</div><article>{}</article><div><p>A reader's remark.</p></div>",
])
def test_density_finds_the_article_without_names(page):
    parts = ["Headline", "The first paragraph has many words and no link, as articles do. " * 4, "Short.", "The last paragraph is long as well, and ends the article. " * 4]
    article = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{p}</p>" for p in parts[1:])
    assert html_text.main_text(page.format(article)) == "\n\n".join(p.strip() for p in parts)


def test_page_texts_keep_addresses(spark, tmp_path):
    rows = [(1, "http://h/1", "<p>Some text."), (2, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = queries.page_texts(spark, str(tmp_path))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect())) == [(1, "http://h/1", "Some text.", 10), (2, None, "", 0)]


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert cut_repeats(docs).count() == 0
    assert packing.pack(docs).count() == 0
    assert sharding.shard(docs)[0].count() == 0
    assert contamination(docs, spark.createDataFrame([("a", "b c")], "item_id string, text string")).count() == 0
    assert contamination(frame(spark, [(1, "b c")]), spark.createDataFrame([], "item_id string, text string")).first().n_hit == 0


LONG = "This paragraph is long enough to count as a part of the article, and holds no link at all. "


@pytest.mark.parametrize("page,expected", [
    (f'<body><article><h1>Head</h1><p>{LONG}</p><div class="search-results-explained"><p>{LONG * 2}</p></div></article></body>', ["Head", LONG, LONG * 2]),
    (f"<body><article><h1>Head</h1><p>{LONG}</p><ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul><p>{LONG}</p></article></body>", ["Head", LONG, "First source", "Second source", LONG]),
    (f"<body><div><h1>Head</h1><p>{LONG}</p><p>{LONG}</p></div><div>" + f"<div><p>A remark. {LONG}</p></div>" * 6 + "</div></body>", ["Head", LONG, LONG]),
], ids=["unlucky name", "list of links", "long remarks"])
def test_articles_stay_whole(page, expected):
    assert html_text.main_text(page) == "\n\n".join(x.strip() for x in expected)
