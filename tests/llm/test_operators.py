"""Every corpus operator against a plain version of itself, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from scoreboard.llm import (
    archives,
    bpe,
    exact_dedup,
    mixing,
    near_duplicates,
    quality,
    repeated_bytes,
    repeated_passages,
    token_counts,
    token_files,
)

COLUMNS = "doc_id long, text string, source string, kept boolean, id string, `row` int, start string"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and long texts, copies, repeats, odd white space; some columns clash with result names."""
    pick = random.Random(4)
    vocabulary = ["a", "the", "Été", "don't", "x1", "ß", "end.", "<|endoftext|>"] + [f"word{i}" for i in range(60)]
    passages = [" ".join(pick.choices(vocabulary, k=90)) for _ in range(4)]
    texts = [None, "", " \n\t ", "one", "one ", "a\x0bb", "a b", "a\xa0b", "long " * 3000, "z" * 900, "$$$ ### " * 30]
    for _ in range(60):
        parts = [" ".join(pick.choices(vocabulary, k=pick.randint(0, 30))), *pick.choices(passages, k=pick.randint(0, 2))]
        texts.append(pick.choice([" ", "\n", "\n\n"]).join(parts))
    texts += texts[5:25]
    out = [(i, t, pick.choice(["s1", "s2", "s10", None]), True, "x", i, None) for i, t in enumerate(texts)]
    pick.shuffle(out)
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Null and repeated identifiers, repeated rows."""
    text = " ".join(f"w{i}" for i in range(30))
    return spark.createDataFrame([(None, text), (None, text), (7, text), (7, text), (7, "other"), (None, None)], "doc_id long, text string")


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]
    return [(path, Tokenizer.from_file(path)) for path in paths]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_exact_copies(documents, rows, empty, odd_ids):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), sha(t.encode())) for t, ids in groups.items() for i in ids}
    for share in (1 / 1000, 0.0):  # with 0, large groups are sorted in parts
        found = exact_dedup.find_copies(documents, common_share=share)
        assert by_id(found, "keep_id", "group_size", "kept", "text_sha256") == expected
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0
    assert exact_dedup.drop_copies(odd_ids).count() == 3


def test_copies_of_a_common_text_are_sorted_in_parts(spark):
    many = spark.range(400).selectExpr("id as doc_id", "if(id % 3 = 0, concat('t', id), 'same') as text")
    found = exact_dedup.find_copies(many).where("text_sha256 = sha2('same', 256)")
    assert {(r.keep_id, r.group_size) for r in found.collect()} == {(1, 266)}
    assert exact_dedup.drop_copies(many).count() == 135


def test_token_counts(documents, rows, empty, odd_ids, vocabularies):
    path, library = vocabularies[0]
    expected = {}
    for i, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[i] = (len((text or "").encode()), n, n > 512)
    assert by_id(token_counts.count_tokens(documents, path), "n_bytes", "n_tokens", "over_limit") == expected
    assert token_counts.count_tokens(empty, path).count() == 0
    assert token_counts.count_tokens(odd_ids, path).count() == 6


def test_encoding_and_decoding(documents, rows, empty, odd_ids, vocabularies):
    path, library = vocabularies[1]
    expected = {}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), ids, library.decode(ids, skip_special_tokens=False))
    assert by_id(bpe.encode_documents(documents, path, with_ids=True), "n_tokens", "ids", "decoded") == expected
    assert bpe.encode_documents(empty, path).count() == 0
    assert bpe.encode_documents(odd_ids, path).count() == 6


def test_token_files_keep_order_and_ids(spark, documents, rows, empty, vocabularies, scratch):
    path, library = vocabularies[1]
    expected, start = {}, 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_tokens(token_files.encode_in_order(documents, path, end_id=2), f"{scratch}/tokens")
    stored = token_files.read_tokens(spark, f"{scratch}/tokens")
    assert by_id(token_files.summarise(stored), "start", "n_tokens", "ids_crc32") == expected
    token_files.write_tokens(token_files.encode_in_order(empty, path), f"{scratch}/none")
    assert token_files.summarise(token_files.read_tokens(spark, f"{scratch}/none")).count() == 0


def test_token_files_with_odd_identifiers(spark, odd_ids, vocabularies, scratch):
    path, library = vocabularies[1]
    token_files.write_tokens(token_files.encode_in_order(odd_ids, path), f"{scratch}/odd")
    found = token_files.summarise(token_files.read_tokens(spark, f"{scratch}/odd")).orderBy("start", "n_tokens").collect()
    sizes = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_ids.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in found) == sizes
    assert [r.doc_id for r in found] == [7, 7, 7, None, None, None]
    assert all(b.start == a.start + a.n_tokens for a, b in zip(found, found[1:]))


def test_quality_measures(documents, rows, empty, odd_ids):
    expected, good = {}, set()
    for i, text, *_ in rows:
        own = [w.decode() for w in split(text)]
        lines = [line for line in (text or "").split("\n") if split(line)]
        times = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        covered = {j for k in range(len(own) - 7) if times[tuple(own[k : k + 8])] > 1 for j in range(k, k + 8)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(own) < 20 or 100 * len(covered) > 30 * len(own)
        chars, twice = sum(map(len, own)), len(lines) - len(set(lines))
        expected[i] = (len(own), chars, symbols, twice, len(covered), failed)
        echoes = sum(a == b for a, b in zip(own, own[1:]))
        many_lines = twice > 3 and 10 * twice > 3 * len(lines)
        rejected = failed or 10 * symbols > len(own) or many_lines or 10 * echoes > 3 * len(own)
        good |= set() if rejected or not 2 * len(own) <= chars <= 20 * len(own) else {i}
    found = quality.measure(documents)
    assert by_id(found, *quality.BASE, "base_failed") == expected
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert kept and kept == good == {r.doc_id for r in quality.keep_good(documents).collect()}
    assert Counter((r.doc_id, r.kept) for r in quality.measure(odd_ids).collect()) == {(None, True): 2, (7, True): 2, (7, False): 1, (None, False): 1}
    assert quality.measure(empty).count() == quality.keep_good(empty).count() == 0


def test_the_order_of_rules_never_changes_the_verdict(documents):
    import pyarrow as pa

    texts = pa.array([r.text for r in documents.select("text").collect()])
    verdicts = {tuple(quality.passes(quality.Texts(texts), random.Random(i).sample(quality.RULES, len(quality.RULES)))) for i in range(8)}
    assert len(verdicts) == 1


@pytest.mark.parametrize("bucket", [repeated_passages.BUCKET, 200])
def test_repeated_passages(documents, rows, empty, odd_ids, monkeypatch, bucket):
    monkeypatch.setattr(repeated_passages, "BUCKET", bucket)
    seen, expected = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        own, gone = split(text), set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        expected[i] = (len(own), len(gone), sha(b" ".join(w for j, w in enumerate(own) if j not in gone)))
    assert by_id(repeated_passages.remove_repeats(documents), "n_words", "n_removed", "kept_sha256") == expected
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert repeated_passages.remove_repeats(odd_ids).count() == 6


@pytest.mark.parametrize(("width", "indexed"), [(40, 2 << 20), (400, 2 << 20), (40, 500), (400, 0)])
def test_repeated_bytes(documents, rows, empty, odd_ids, width, indexed):
    raw = {i: (text or "").encode() for i, text, *_ in rows}
    times = Counter(t[k : k + width] for t in raw.values() for k in range(len(t) - width + 1))
    expected = {}
    for i, text in raw.items():
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - width + 1):
            gone[k + 1 : k + width + 1] |= times[text[k : k + width]] > 1
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        expected[i] = (len(text), len(text) - len(kept), int(np.sum(gone[1:] & ~gone[:-1])), sha(kept))
    found = repeated_bytes.remove_repeats(documents, width=width, indexed=indexed)
    assert by_id(found, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert repeated_bytes.remove_repeats(empty).count() == 0
    assert repeated_bytes.remove_repeats(odd_ids).count() == 6


def test_patterned_text_without_repeats_stays(spark):
    """Texts built from a doubling pattern, made up to resemble one another, share no 400 bytes."""
    pattern = [bin(i).count("1") % 2 for i in range(4096)]
    texts = ["".join("ab"[bit ^ flip] for bit in pattern[k : k + 736]) for k, flip in ((0, 0), (0, 1), (1024, 0), (3000, 1))]
    raw = [t.encode() for t in texts]
    times = Counter(t[k : k + 400] for t in raw for k in range(len(t) - 399))
    expected = {}
    for i, text in enumerate(raw):
        gone = {k + j for k in range(len(text) - 399) if times[text[k : k + 400]] > 1 for j in range(400)}
        expected[i] = (len(gone),)
    assert expected[0] == (0,)
    found = repeated_bytes.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert by_id(found, "n_removed") == expected


def test_source_mix(documents, rows, empty, odd_ids):
    sizes, sources = {i: len(split(t)) for i, t, *_ in rows}, {i: s for i, _, s, *_ in rows}
    found = by_id(mixing.mix(documents), "size", "source_size", "target", "taken")
    assert {i: v[0] for i, v in found.items()} == sizes
    assert all(v[3] <= 2 * v[0] for v in found.values())
    taken, total = defaultdict(int), defaultdict(int)
    for i, v in found.items():
        taken[sources[i]] += v[3]
        total[sources[i]] += v[0]
    for i, v in found.items():
        assert v[1] == total[sources[i]] and v[2] <= 2 * v[1]
        assert abs(taken[sources[i]] - v[2]) <= 0.01 * v[2] + 2
    assert by_id(mixing.mix(documents.repartition(7)), "taken") == {i: (v[3],) for i, v in found.items()}
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    words_of = Counter()
    for r in mixed.collect():
        words_of[r.doc_id] += len(split(r.text))
    assert words_of == Counter({i: v[3] for i, v in found.items() if v[3]})
    assert mixing.mix(empty).count() == mixing.mix_documents(empty).count() == 0
    assert mixing.mix(odd_ids.selectExpr("*", "cast(null as string) source")).count() == 6


def test_repeated_identifiers_give_the_same_mix_again(spark):
    texts = [(i % 7 if i % 5 else None, " ".join(["word"] * (i + 1)), "s") for i in range(300)]
    mixes = []
    for parts in (1, 5):
        table = spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(parts)
        mixes.append(Counter((r.doc_id, r.size, r.taken) for r in mixing.mix(table).collect()))
    assert mixes[0] == mixes[1]


def test_shards_drawn_in_ranges_use_every_draw_once(spark):
    draws = [1000, 0, 37, 5]
    whole = mixing.draw_shards(draws, 16, 3)
    for ranges in (1, 4, 1024):
        found = [tuple(r) for r in mixing.shard_draws(spark, draws, 16, 3, ranges).collect()]
        for number, wanted in enumerate(draws):
            own = sorted((first, count) for _, n, first, count in found if n == number)
            assert [first for first, _ in own] == [sum(c for _, c in own[:i]) for i in range(len(own))]
            assert sum(count for _, count in own) == wanted
        sizes = Counter()
        for place, _, _, count in found:
            sizes[place] += count
        assert sorted(sizes) == list(range(66)) and set(sizes.values()) <= {16, 2}
    assert sorted(found) == sorted(whole)


def test_many_tasks_read_many_archives(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "MOST_RECORDS", 5)
    pages = spark.range(60).selectExpr("id page_id", "'u' url", "concat('made up page ', id) html").repartition(2)
    written = archives.write_archives(pages, f"{scratch}/many")
    assert written.count() >= 12
    read = archives.read_archives(written, f"{scratch}/many").withColumn("task", F.spark_partition_id())
    assert read.select("page_id").distinct().count() == 60
    assert read.select("task").distinct().count() > written.count() // 2


def test_targets_share_the_excess_by_weight():
    assert mixing.share_out([10, 100, 100], [5, 2, 1], 315) == [20.0, 196.66666666666666, 98.33333333333333]
    assert mixing.share_out([0, 10], [5, 2], 15) == [0.0, 15.0]


def test_permutations_reach_every_index():
    for size in (1, 2, 7, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 3))) == list(range(size))


def test_near_duplicates(documents, rows, empty, odd_ids):
    def fingerprint(text):
        own = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text, *_ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = near_duplicates.group_near_copies(documents)
    assert by_id(found, "fingerprint", "component_id") == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert sorted(r.doc_id for r in near_duplicates.drop_near_copies(documents).collect()) == sorted(set(root.values()))
    assert near_duplicates.group_near_copies(empty).count() == 0
    assert near_duplicates.group_near_copies(odd_ids).where("kept").count() == 3


def test_crowded_bands_are_cut_without_losing_links(spark):
    # Fingerprints that agree in at least 44 bits, so that every band holds many of them.
    random = np.random.default_rng(9)
    bits = np.array([0, 3, 7, 12, 18, 21, 22, 27, 30, 35, 40, 42, 45, 48, 50, 55, 58, 60, 62, 63], np.uint64)
    flips = random.random((400, 20)) < 0.25
    values = np.unique((flips.astype(np.uint64) << bits).sum(axis=1, dtype=np.uint64))
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    root = np.arange(len(values))
    for _ in values:
        root = np.where(close, root[None, :], len(values)).min(axis=1)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    places = near_duplicates.meeting_places(table, crowded=20)
    assert places.groupBy("mask", "key").count().agg(F.max("count")).first()[0] <= 20
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    found = np.arange(len(values))
    links = [(place[r.a], place[r.b]) for r in near_duplicates.find_links(table, crowded=20).collect()]
    for _ in values:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    assert len(set(root)) < len(values) and found.tolist() == root.tolist()


def test_index_joins_chains_of_close_fingerprints():
    pick = np.random.default_rng(2)
    values = np.unique(np.concatenate([pick.integers(0, 1 << 62, 300), (1 << np.arange(40)) - 1]).astype(np.uint64))
    index = near_duplicates.GrayIndex(values, np.zeros(len(values), np.int64))
    index.find_links(2)
    expected = np.arange(len(values))
    near = np.bitwise_count(index.values[:, None] ^ index.values[None, :]) <= 2
    for _ in values:
        expected = np.array([expected[row].min() for row in near])
    assert index.component.tolist() == expected.tolist()


def test_archives_round_trip(spark, scratch):
    page = "<p>made up</p>" * 20
    pages = [(3, "http://a.test/ü x", page), (1, None, page), (2, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", page + "é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = archives.write_archives(table, f"{scratch}/warc")
    found = {r.page_id: r for r in archives.read_archives(written, f"{scratch}/warc", with_html=True).collect()}
    assert set(found) == {p[0] for p in pages}
    for page_id, _, html in pages:
        own = found[page_id]
        assert (own.payload_bytes, own.payload_digest) == (len((html or "").encode()), sha((html or "").encode()))
        assert (own.record_type, own.refers_to) == (("revisit", 1) if page_id in (2, 3) else ("response", None))
        assert own.html == (None if page_id in (2, 3) else html or "")
    twice = archives.write_archives(table.unionAll(table), f"{scratch}/twice")
    stored = Counter(tuple(r) for r in archives.read_archives(written, f"{scratch}/warc").collect())
    assert Counter(tuple(r) for r in archives.read_archives(twice, f"{scratch}/twice").collect()) == stored + stored
    none = archives.write_archives(table.limit(0), f"{scratch}/none")
    assert archives.read_archives(none, f"{scratch}/none").count() == 0


def test_zip_directory_with_64_bit_fields():
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as archive:
        with archive.open("a", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        archive.writestr("b", b"packed" * 9, compress_type=zipfile.ZIP_DEFLATED)
    members = archives.read_directory(made)
    made.seek(archives.locate(made, members["a"]))
    assert made.read(members["a"].size) == b"stored bytes"
    with pytest.raises(ValueError, match="compressed"):
        archives.locate(made, members["b"])
    with pytest.raises(ValueError, match="not a ZIP"):
        archives.read_directory(io.BytesIO(b"nothing"))
