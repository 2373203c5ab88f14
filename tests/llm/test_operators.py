"""Corpus operators on small tables made up for the tests, against plain Python versions."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import bpe, exact_dedup, near_dedup, packing, pseudonyms, token_store, toxicity
from tillroll.llm import url_trust, vector_search, web_archives
from tillroll.llm.components import connected_components
from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.token_ids import TextEncoder

# Made-up texts: white space of all kinds, an added token, other scripts, repeats, a long one.
TEXTS = [
    None, "", " ", "a  b\n\n c ", "Don't I'll 'sx", "<|endoftext|>hi <|endoftext|>", "日本語 ½ 👩‍👧",
    "same words again", "same words again", "x" * 5000, "long " * 3000, "a\x1cb\x85c d", "\t1,234.5\r\n",
]
EXTRA = "doc_id long, text string, ids int, hash string, node int, row int, bucket string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves, and a row without id."""
    rows = [(i, t, None, "h", 1, 2, None, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", 1, None, None, None, "b", None)], EXTRA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer_path())


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_bpe_agrees_with_the_library(docs, library):
    found = by_id(bpe.round_trip_digests(docs))
    assert len(found) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    back = by_id(bpe.decode_ids(bpe.encode_texts(docs)))
    assert all(back[i].text == (text or "") for i, text in enumerate(TEXTS))


def test_bpe_splits_at_every_character_like_the_library(library):
    own = bpe.tokenizer_at(bpe.default_tokenizer_path())
    for code in [*range(1, 0x500), *range(0x2000, 0x2070), 0x3000, 0x1F600]:
        text = f"a{chr(code)}b {chr(code)} 1{chr(code)}"
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_remembered_words_never_change_the_ids(library):
    """Random texts of awkward characters, with memories small enough to forget all the time."""
    own = bpe.tokenizer_at(bpe.default_tokenizer_path())
    encoder = TextEncoder(bpe.default_tokenizer_path(), remembered=60)
    random = np.random.default_rng(3)
    parts = ["a", "word", " ", " ", " ", "\n", "\t", "\x1c", "!", "?", "'s", "9", "é", "字", "\u0301", "<|endoftext|>"]
    for size in random.integers(0, 14, 3000):
        text = "".join(random.choice(parts, size))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids == own.encode(text)


def test_bpe_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY_ENTRIES", 10)
    memory = bpe.StretchMemory(str.upper)
    assert [memory[c] for c in "abcdefghijabcxyz" * 3] == list("ABCDEFGHIJABCXYZ" * 3)
    assert len(memory) <= 5 and len(memory.older) <= 5


def test_elias_fano_round_trip():
    random = np.random.default_rng(1)
    for values in ([], [0], [0, 0, 7, 7, 10**12], np.sort(random.integers(0, 10**6, 5000))):
        coded, size = EliasFano.from_bytes(EliasFano.encode(np.array(values)).to_bytes() + b"more")
        assert size == len(EliasFano.encode(np.array(values)).to_bytes())
        assert coded.values().tolist() == list(values)
        assert [coded.select(i) for i in range(0, len(values), 97)] == list(values)[::97]


def test_token_store_reads_back_what_the_library_encodes(docs, library, monkeypatch):
    rows = token_store.stored_token_ids(docs).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [row.doc_id for row in rows] == [None, *range(len(TEXTS))]
    start = 0
    for row, text in zip(rows, ["no id", *TEXTS], strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    block = token_store.Block(token_store.pack_block([3, 9], [np.array([70000]), np.array([1, 2])]))
    assert block.document(1).tolist() == [1, 2] and block.doc_ids().to_pylist() == [3, 9]


def test_packing_holds_every_token_once_without_padding(docs, library):
    pieces = packing.pack_documents(docs, capacity=64).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) and set(own.doc_tokens) == {len(ids)}
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        total = int(sequence.length.sum())
        assert total <= 64 and total & (total - 1) == 0


def test_packing_balances_cost():
    lengths = [1500, 1400, 900, 800, 700, 600, 500, 400, 300, 200] * 20
    cost = Counter()
    for _, _, length, sequence, _ in packing.assign(lengths):
        cost[sequence] += packing.piece_cost(length)
    full = [cost[s] for s, size in enumerate(packing.sequence_lengths(sum(lengths), 2048)) if size == 2048]
    assert max(full) / min(full) < 1.6


def test_exact_groups(docs):
    found = by_id(exact_dedup.exact_groups(docs))
    groups = {}
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        groups.setdefault(text or "", []).append(i)
    for text, members in groups.items():
        for i in members:
            row = found[i]
            keep = max(members, key=lambda m: -1 if m is None else m)
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(members), i == keep)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_exact_groups_look_entries_up_by_bucket(docs, capsys):
    exact_dedup.exact_groups(docs).explain()
    assert re.search(r"Join \[bucket#", capsys.readouterr().out)


def test_equal_hashes_are_chained(docs):
    """With a hash that only tells short texts from long ones, texts still meet only their copies."""
    def length(text):
        return F.length(text).cast("long") % 2

    assert sorted(exact_dedup.exact_groups(docs, length).collect(), key=str) == sorted(
        exact_dedup.exact_groups(docs).collect(), key=str
    )
    kept = exact_dedup.keep_one_of_each(docs, length).collect()
    assert sorted(kept, key=str) == sorted(exact_dedup.keep_one_of_each(docs).collect(), key=str)


def test_repeated_rows_leave_one(docs):
    kept = exact_dedup.keep_one_of_each(docs.unionByName(docs)).collect()
    assert sorted(kept, key=str) == sorted(exact_dedup.keep_one_of_each(docs).collect(), key=str)


def test_directory_splits_only_overfull_buckets(spark):
    def buckets(hashes, capacity=100):
        table = spark.createDataFrame([(h,) for h in hashes], "text_hash long")
        depth, cells = exact_dedup.directory(table, capacity)
        return depth, {r.cell: r.bucket for r in cells.collect()}

    # 110 hashes in the first 1/4096 of the range fill its two halves; 5 lie in the upper half.
    low = [*range(50), *(2**51 + k for k in range(60))]
    depth, cells = buckets([*low, *range(-5, 0)])
    assert depth == 13 and cells == {0: 0, 1: 1, 2**13 - 1: 2**12}
    assert set(buckets(range(90))[1].values()) == {0}
    assert buckets([])[1] == {}
    # No depth is too great: hashes that differ only in their last bits are split as well.
    depth, cells = buckets(range(8), capacity=2)
    assert depth == exact_dedup.HASH_BITS and len(set(cells.values())) == 4


# Made-up personal data.
PRIVATE = "mail bo.42@mail8.example.com, +1 (988) 555-2485 4041894974608795 42.144.35.254 2024-02-28."


def test_pseudonyms_keep_format_and_links(spark):
    rows = [(1, PRIVATE), (2, "card 4041 8949 7460 8795"), (3, "v4.0. 4041894974608796 2024-02-30"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = by_id(pseudonyms.pseudonymise(docs, "key", count_column="n"))
    shape = lambda text: re.sub("[a-z]", "a", re.sub(r"\d+", "9", text))
    assert found[1].n == 5 and shape(found[1].text) == shape(PRIVATE)
    assert not any(part in found[1].text for part in ("bo.42", "555-2485", "4041894974608795", "42.144.35", "2024-02-28"))
    card = re.search(r"\d{16}", found[1].text)[0]
    assert found[2].text.replace(" ", "") == "card" + card
    digits = [int(d) * (1 + i % 2) for i, d in enumerate(card[::-1])]
    assert sum(d - 9 * (d > 9) for d in digits) % 10 == 0
    assert [found[i].text for i in (3, 4, 5)] == [rows[2][1], None, ""]
    other = by_id(pseudonyms.pseudonymise(docs, "other key"))
    assert other[1].text != found[1].text


# Made-up phone numbers, dates and secrets, each with the text around it that must stay.
FORMS = [
    "call (|743) 555-3824| now", "|743-555-3824|.", "|743.555.3824|", "1-|743-555-3824|", "+1 |743 555 3824| 12 times",
    "+34 |912 34 56 78| 2024", "+34|912345678|", "0034 |912 34 56 78|", "tel. |912 34 56 78|", "|91 234 56 78|",
    "0|1 23 45 67 89| 12", "+33 |1 23 45 67 89|", "+44 (0)|20 7946 0958|", "0|20 7946 0958|", "+353 |1 234 5678|",
    "0|30/1234567|", "(0|30) 123456|", "+49 |30 123456|",
    "|28.02.2024|.", "|28/02/2024|", "|28-02-2024|", "|3.4.2024|", "|12/25/2024|", "|2024/02/28|", "|28.02.24|",
    "|28 February 2024|", "|February 28, 2024|", "|28. März 2024|", "le |28 février 2024|", "|28 de febrero de 2024|",
    'token = "|9c8b45435718dcc700c184a7e303cdc64c6a8f7f|"', "TOKEN = '|9C8B45435718DCC700C184A7E303CDC64C6A8F7F|'",
    '{"api_key": "|Xy-12_abcDEF|"}',
]
# Almost such values: no date of the calendar, versions, amounts, short words, digits alone.
OTHERS = ["30.02.2024", "45/13/2024", "1.2.10", "612 345 678", "1,000,000.50", 'token = "none"', "7435553824", "may 2024"]


def test_pseudonyms_know_every_usual_form(spark):
    rows = [(i, form.replace("|", "")) for i, form in enumerate(FORMS + OTHERS)]
    found = by_id(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "key", "n"))
    new = {}
    for i, form in enumerate(FORMS):
        before, value, after = form.split("|")
        assert found[i].n == 1, form
        assert found[i].text.startswith(before) and found[i].text.endswith(after), (form, found[i].text)
        new[form] = found[i].text[len(before) : len(found[i].text) - len(after)]
        assert new[form] != value
    assert [found[len(FORMS) + i].text for i in range(len(OTHERS))] == OTHERS
    digits = lambda form: re.sub(r"\D", "", new[form])
    assert len({digits(form) for form in FORMS[:5]}) == len({digits(form) for form in FORMS[5:9]}) == 1
    assert digits(FORMS[10]) == digits(FORMS[11]) and digits(FORMS[12]) == digits(FORMS[13])
    assert new["|28.02.2024|."] == new["|28/02/2024|"].replace("/", ".") == new["|28-02-2024|"].replace("-", ".")
    month, day, _ = map(int, new["|12/25/2024|"].split("/"))
    assert month <= 12 < day
    assert re.fullmatch("[0-9a-f]{40}", new[FORMS[30]]) and re.fullmatch("[0-9A-F]{40}", new[FORMS[31]])


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(12 * 7).select(F.array(F.col("id") % 12, F.floor(F.col("id") / 12)).alias("v"))
    sizes = F.array(F.lit(12), F.lit(7)).cast("array<long>")
    moved = pairs.select(pseudonyms.permute(F.col("v"), sizes, "key", "kind").alias("v")).collect()
    assert len({tuple(row.v) for row in moved}) == 84


def plain_components(rows, width, percent):
    """Every pair compared: (number of shingles, smallest reachable id) by id."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        grams = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both * 100 >= percent * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    return {i: (len(sets[i]), lowest[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, width, percent):
    """Chains of edits, a passage in every text and many short texts, in tiny blocks."""
    monkeypatch.setattr(near_dedup, "FREQUENT_FROM", 2)
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 5)
    random = np.random.default_rng(3)
    passage, texts = [f"p{k}" for k in range(12)], [None, "", " ", "one", "One", "a b"]
    for _ in range(5):
        words = [f"w{k}" for k in random.integers(0, 400, int(random.integers(5, 90)))]
        for _ in range(9):
            words = words.copy()
            words[int(random.integers(len(words)))] = f"e{random.integers(9)}"
            texts += [" ".join(words), " ".join(words + passage)]
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id int, text string, node int, size int")
    found = near_dedup.near_duplicate_components(docs, width, percent).collect()
    expected = plain_components(rows, width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    kept = near_dedup.keep_one_of_each_component(docs, width, percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected.values()})


@pytest.mark.parametrize("percent", [80, 85])
def test_frequent_shingles_are_signatures_only_in_pairs(percent):
    random = np.random.default_rng(4)
    for size in (300, 1030, 20_000):
        tokens = np.unique(random.integers(0, 2**64, size, np.uint64))
        frequent = tokens[tokens < near_dedup.last_counted(percent)]
        found = near_dedup.signatures(tokens, frequent, percent)
        assert not np.isin(found, tokens).any() and len(found) < 4 * size
        # As different as a similar set may be: tokens that come first are missing.
        similar = tokens[near_dedup.largest_difference(size, percent) :]
        assert np.isin(near_dedup.signatures(similar, frequent, percent), found).any()


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_url_rules_and_trust(spark):
    urls = [
        None, "no address", "HTTPS://WWW.Example.com/en/1?x", "http://a.example.com/en/2", "http://a.example.com",
        "http://bad.net/fr/#top", "http://bad.net/de/", "http://linker.org/", "http://friend.org/", "http://alone.org/x",
    ]
    html = {7: '<a href="http://bad.net/de/">', 4: "<a href=//friend.org/x>"}
    pages = spark.createDataFrame([(i, u, html.get(i)) for i, u in enumerate(urls)], "page_id int, url string, html string")
    rules = [url_trust.Rule("allow", "com"), url_trust.Rule("block", "example.com", "/en/"),
             url_trust.Rule("allow", "www.example.com", "/en/"), url_trust.Rule("block", "net", "/fr/")]
    found = {r.page_id: r for r in url_trust.judge_pages(pages, rules).collect()}
    assert [found[i].rule for i in range(6)] == [None, None, "www.example.com/en/", "example.com/en/", None, "net/fr/"]
    assert (found[2].host, found[2].path, found[1].host, found[4].path) == ("www.example.com", "/en/1", "", "")
    # The page next to a blocked one and the host that links to it are blocked as well.
    assert [found[i].verdict for i in (0, 6, 7, 8, 9)] == ["allow", "block", "block", "allow", "allow"]


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(i, f"http://h{i}.org/", f'<a href="http://h{i + 1}.org/">') for i in range(12)]
    pages = spark.createDataFrame([*rows, (12, "http://h12.org/", "")], "page_id int, url string, html string")
    found = url_trust.judge_pages(pages, [url_trust.Rule("block", "h12.org")]).collect()
    assert {r.verdict for r in found} == {"block"}
    for row in found:
        assert row.distrust == pytest.approx(0.15 * 0.85 ** (12 - row.page_id), abs=1e-4)


def test_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(5)
    words, bad = [f"word{chr(97 + k)}" for k in range(26)], ["vilea", "vileb", "nasty", "awfulo"]
    rows = []
    for i in range(400):
        text = list(random.choice(words, 30))
        if toxic := i % 4 == 0:
            text[3:3] = random.choice(bad, 2)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 7)], "doc_id int, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    scored = by_id(toxicity.score(table, model))
    for i, _, toxic in rows:
        assert (scored[i].score >= toxicity.REJECT_FROM) == bool(toxic)
    assert scored[900].score == scored[901].score < 0.3
    nothing = toxicity.train(table, table.where("false").select("doc_id", "toxic"))
    assert toxicity.score(table, nothing).where("score > 0.5").count() == 0


def test_nearest_vectors_against_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((600, 16)).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).toPandas()
    hits, exact = 0, vectors.astype(float)
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != query][:10]
        own = own.sort_values("rank")
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.score, distance[own.vec_id], rtol=1e-12)
        assert own["rank"].tolist() == list(range(1, 11))
    assert set(found.query_id) == set(range(0, 600, 50)) and hits >= 0.9 * 120
    few = table.where("vec_id < 3")
    assert vector_search.nearest_vectors(few, few.where("vec_id = 0")).count() == 2


ARC = (
    "filedesc://x 0.0.0.0 20000101000000 text/plain {size}\n{version}\n"
    "\nhttp://a.org/a b 1.2.3.4 20010203040506 text/html{more} {length}\n{block}"
)


@pytest.mark.parametrize("fields, more", [("", ""), (" Result-code Checksum Location Offset Filename", " 200 - - 0 f")])
def test_arc_versions(fields, more):
    version = f"1 0 test\nURL IP-address Archive-date Content-type{fields} Archive-length\n"
    block = "HTTP/1.1 200 OK\r\n\r\n<p>\nhttp://b.org/ 1 2 3 4\n"
    data = ARC.format(size=len(version), version=version[:-1], more=more, length=len(block), block=block).encode()
    records = list(web_archives.arc_records(data * 2))
    assert [(f["URL"], f["Archive-date"], c.decode()) for f, c in records] == [("http://a.org/a b", "20010203040506", block)] * 2
    with pytest.raises(ValueError):
        list(web_archives.arc_records(data[:-1]))


@pytest.mark.parametrize(
    "job",
    [
        bpe.round_trip_digests, exact_dedup.exact_groups, exact_dedup.keep_one_of_each, token_store.stored_token_ids,
        packing.pack_documents, near_dedup.near_duplicate_components, near_dedup.keep_one_of_each_component,
        lambda docs: pseudonyms.pseudonymise(docs, "key"),
        lambda docs: toxicity.score(docs, toxicity.train(docs, docs.selectExpr("doc_id", "score toxic"))),
    ],
)
def test_empty_tables_give_empty_results(docs, job):
    assert job(docs.where("false")).count() == 0
