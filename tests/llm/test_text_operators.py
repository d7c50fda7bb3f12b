"""Operators over texts, against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyrank.llm import bwt_dedup, decontaminate, fm_dedup, jobs, mixing, near_dedup, perplexity, personal_data, token_store, toxicity, wrappers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, extra string"


def corpus(seed: int = 1) -> list[tuple]:
    """Random words with copies, near copies, shared passages, an empty and a null text, and repeated rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = text(70), [text(rng.choice([0, 1, 3, 60, 200])) for _ in range(40)]
    texts += [texts[5], texts[5] + " end", f"{text(20)}\n{passage} {text(9)}", f"{passage}\t{text(30)} {passage}", "A", "a", None, "", " \n "]
    for i in range(6):
        near = texts[7 + i].split(" ")
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    rows = [(i * 3, t, ["en", None][i % 2], ["s1", "s2", None][i % 3], "x") for i, t in enumerate(texts)]
    return [*rows, (None, passage, "en", "s1", "x"), rows[44], rows[44]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for doc_id, text, *_ in corpus():
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(i for i in sets if i is not None), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(near_dedup.near_duplicates(docs))
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_repeated_passages_match_every_window(docs, empty):
    first, want = {}, {}
    rows = {r[0]: WORD.findall(r[1] or "") for r in corpus()}
    for i in sorted(i for i in rows if i is not None):
        for k in range(len(rows[i]) - 49):
            first.setdefault(tuple(rows[i][k : k + 50]), i)
    for i, w in rows.items():
        gone = {k + j for k in range(len(w) - 49) if i is not None and first[tuple(w[k : k + 50])] < i for j in range(50)}
        want[i] = (len(w), len(gone), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest())
    assert by_id(fm_dedup.remove_repeated_passages(docs)) == want
    assert any(n for _, n, _ in want.values())
    assert fm_dedup.remove_repeated_passages(empty).count() == 0


def test_repeated_strings_match_every_string(docs, empty):
    seen, want = set(), {}
    rows = {r[0]: (r[1] or "").encode() for r in corpus()}
    for i in sorted(rows, key=lambda i: (i is not None, i)):
        data, gone = rows[i], np.zeros(len(rows[i]), bool)
        for k in range(len(data) - 99 if i is not None else 0):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    assert by_id(bwt_dedup.remove_repeated_strings(docs)) == want
    assert bwt_dedup.remove_repeated_strings(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    plain, start, want = Tokenizer.from_file(jobs.tokenizer_file()), 0, []
    rows = [*corpus(), (999, "a  b \n c<|endoftext|> d\x1c ! x ", None, None, None)]
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_store.token_digests(spark, spark.createDataFrame(rows, DOCS), jobs.tokenizer_file())
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want
    assert token_store.token_digests(spark, empty, jobs.tokenizer_file()).count() == 0


def test_columns_of_texts_are_encoded_as_each_text_by_itself():
    # Made-up texts with every kind of white space, at their starts and ends too.
    rng = random.Random(4)
    parts = [*token_store._SPACE, " ", "\n", "  ", "a", "Ab's", "é", "Ã", "\u2010x", "\u3001", "😀", "12,5", "<|endoftext|>", "\x00", "\x1c"]
    texts = ["skipped", None, "", " ", *["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(500)], "", None]
    encode = token_store.Encoder(jobs.tokenizer_file(), remember=50)
    want = [encode.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]
    for kind in (pa.string(), pa.large_string()):
        assert [ids.tolist() for ids in encode(pa.array(texts, kind)[1:])] == want
    assert len(encode.known) == 50
    assert [ids.tolist() for ids in encode(pa.array([None, ""], pa.string()))] == [[], []] and encode(pa.array([], pa.string())) == []


def test_token_file_gives_any_token():
    ids = np.random.default_rng(3).choice([0, 5, 255, 256, 50_000, 70_000], 1000)
    file = token_store.TokenFile(token_store.pack(ids, [4, None], np.array([300, 1000])))
    assert [file[i] for i in range(1000)] == ids.tolist()
    assert all((file.tokens(a, b) == ids[a:b]).all() for a, b in ((0, 0), (0, 1000), (63, 65), (301, 999)))
    assert (file.document(1) == ids[300:]).all()


def test_leaks_are_found_and_clean_texts_are_not(spark, docs, empty):
    rng = random.Random(5)
    items = [" ".join(rng.choices(["red", "blue", "green", "Black", "white", "grey", "pink"], k=n)) for n in (15, 30, 60)]
    texts = [f"start {items[0]} end", items[1].upper(), " ".join(items[2].split()[:58]), " ".join(items[1].split()[:15]), "a b c d e f"]
    found = decontaminate.find_leaks(
        docs.select("doc_id", "text").unionByName(spark.createDataFrame([(9000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")),
        spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(9000, 0), (9001, 1), (9002, 2)]
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert decontaminate.find_leaks(empty, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).count() == 0


def test_mix_meets_its_targets(docs, empty):
    sized = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    got = mixing.mix(sized).toPandas()
    taken = (got["copies"] * got["size"]).groupby(got.source.fillna("")).sum()
    target = got.groupby(got.source.fillna("")).target.max()
    assert len(got) == sized.count() and got["copies"].between(0, 3).all()
    largest = got.groupby(got.source.fillna(""))["size"].max()  # whole copies leave at most half a document
    assert target.sum() == pytest.approx(got["size"].sum()) and ((taken - target).abs() <= largest / 2).all()
    assert mixing.mix(empty.selectExpr("doc_id", "source", "1L as size")).count() == 0


def test_quality_counts(docs, empty):
    got = by_id(perplexity.judge(docs))
    for i, text, *_ in corpus():
        w, t = WORD.findall(text or ""), text or ""
        windows = list(zip(w, w[1:], w[2:]))
        again = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert got[i][:5] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        assert not (got[i][5] and got[i][6])
    assert perplexity.judge(empty).count() == 0


def test_gram_model_sums_to_one():
    letters = np.random.default_rng(2).integers(0, 32, (4000, 4), dtype=np.uint64) + np.uint64(0x430)
    codes = (letters << np.array([48, 32, 16, 0], np.uint64)).sum(axis=1, dtype=np.uint64)
    model = perplexity.GramModel(*np.unique(codes, return_counts=True))
    for context in (*codes[:3] >> np.uint64(16), np.uint64(77)):
        assert np.exp(model.log_probability((context << np.uint64(16)) + np.arange(1 << 16, dtype=np.uint64)), dtype=float).sum() == pytest.approx(1, abs=1e-3)


def test_quality_rejects_texts_unlike_their_language(spark):
    # Made-up documents: one in another script, one made of menu entries.
    rng = random.Random(6)
    made = lambda parts: ["".join(rng.choices(parts.split(), k=3)) for _ in range(400)]
    words, other = made("ri ver mo ves un der old brid ges win ter"), made("ре ка те чёт под ста ры ми мос та")
    texts = [" ".join(rng.choices(words, k=rng.randint(80, 200))) for _ in range(60)]
    texts += [" ".join(rng.choices(other, k=100)), " | ".join(rng.choices(words, k=100))]
    got = by_id(perplexity.judge(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")))
    assert not any(got[i][5] for i in (60, 61)) and [got[i][6] for i in (60, 61)] == [False, False]
    assert all(got[i][6] for i in range(60))


def test_personal_data_spans(spark, empty):
    # Made-up personal data and credentials.
    key = "0123456789abcdef0123456789ab"
    texts = ["é a.b@c.example.org_d@e.fr x@y", "1.2.3.4 and 1.2.3.999", "4111 1111-1111 1111, 4111111111111112", "+1 (017) 555-7713", None,
             *[f"token = {key}{i}f" for i in range(5)], "token = my1secret9", "size = 12 apples42"]
    rows = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i][5] for i in range(5)] == ["email:2:19,email:19:26", "ip:0:7", "card:0:19", "phone:0:17", ""]
    assert rows[10][5] == "id:8:18" and rows[11][5] == ""
    assert rows[0][:4] == (2, 0, 0, 0) and rows[4][4] == hashlib.sha256(b"").hexdigest()
    assert personal_data.find_personal_data(empty).count() == 0


def test_toxicity_reads_through_disguises(spark, empty):
    # Made-up insults in made-up sentences.
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choices(["the", "river", "moves", "under", "old", "bridges", "every", "winter"], k=12))
    known = [(f"{plain()} {'idiot ' * (i % 3 == 0)}{plain()}", int(i % 3 == 0)) for i in range(120)]
    docs = spark.createDataFrame([(0, f"{plain()} 1d10t"), (1, plain()), (2, f"you i d i o t {plain()}"), (3, None), (4, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([(100 + i, *row) for i, row in enumerate(known)], "doc_id long, text string, toxic int")
    got = by_id(toxicity.score(docs.unionByName(labelled.select("doc_id", "text")), labelled))
    assert [got[i][0] >= 0.7 for i in range(5)] == [True, False, True, False, False]
    assert toxicity.score(empty, labelled).count() == 0 and toxicity.score(docs, labelled.limit(0)).count() == 5


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>one\n <b>two</b><p>three</article><footer>end</footer>"
    plain = "<div class='cookie-note'>We use</div><div><h1>{0}</h1><p>Text {0}</p><p>Subscribe today</p></div><script>x()</script>"
    rows = [(1, "http://a.example/1", marked), (2, "http://a.example/2", None), (3, None, ""), *[(10 + i, f"https://b.example/{i}", plain.format(i)) for i in range(4)]]
    got = by_id(wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert got[1][1:] == ("A & B\none two\nthree", 19) and got[2][1:] == ("", 0) and got[3] == (None, "", 0)
    assert "Text 2" in got[12][1] and "We use" not in got[12][1]


def test_main_text_judges_every_block_of_a_repeated_group(spark):
    advert, text = "<div class='ad'>Buy {0}</div>", "<p>Text {0}</p>"
    first = "<article>" + (advert + text) * 2 + "</article>"
    last = "<article>" + (text + advert) * 2 + "</article>"
    rows = [(i, "http://a.example/", page.format(i)) for i, page in enumerate([first, last])]
    got = by_id(wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert [got[i][1] for i in range(2)] == ["Text 0\nText 0", "Text 1\nText 1"]


def test_main_text_follows_changing_text_beside_and_inside_articles(spark):
    page = "<div><h2>Story {0}</h2><p>It tells of {0}</p></div><article><h3>Read our magazine</h3></article><article><p>Next: {0}</p></article>"
    copied = "<nav>{0}</nav><article><h1>Copied</h1><p>Same words</p></article>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(20)] + [(100 + i, "http://b.example/", copied.format(i)) for i in range(20)]
    got = by_id(wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert got[7][1] == "Story 7\nIt tells of 7\nNext: 7"
    assert got[107][1] == "Copied\nSame words"


def test_main_text_keeps_whole_articles(spark):
    recipe = """<nav>Home</nav><article><h1>Recipe {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2>
        <section class="notice-board"><p>Boil all day</p></section><div class="cookie-notice">We use {0} cookies</div><p class="x>Stir {0} times</p></article>"""
    rows = [(i, "http://a.example/", recipe.format(i)) for i in range(40)]
    got = by_id(wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert all(got[i][1] == f"Recipe {i}\nIngredients\n{i} eggs\nMethod\nBoil all day\nStir {i} times" for i in range(40))


def test_stages_keep_rows_and_columns_of_any_name(docs, empty):
    odd = docs.withColumnsRenamed({"lang": "_id", "extra": "kept_id"}).selectExpr("*", "1 as copies", "2 as `_copy`", "'r' as id", "'x' as row")
    for stage in (near_dedup.without_near_duplicates, mixing.mixed_documents):
        assert stage(odd).columns == odd.columns
        assert stage(empty).count() == 0
    groups = by_id(near_dedup.near_duplicates(docs, n=5))
    kept = near_dedup.without_near_duplicates(odd).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(i) for i, g in groups.items() if g[2])
    mixed = mixing.mixed_documents(odd.where("doc_id is not null").dropDuplicates(["doc_id"]))
    taken = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    plan = mixing.mix(docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "source", mixing.word_count(docs.text).alias("size")))
    assert taken == {r.doc_id: r["copies"] for r in plan.collect() if r["copies"]}


def test_long_values_are_marked_to_their_end(spark):
    # Made-up credentials; the values and one key are longer than any usual one.
    token = "0a1b2c3d4e" * 40
    texts = [f"token = {token}{i}f" for i in range(6)] + [f"{'very-long-' * 9}token = {token}7f", f"--token = {token}9f."]
    rows = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i][5] for i in range(6)] == ["id:8:410"] * 6
    assert rows[7][5].startswith("id:10:41")


def test_rejected_rows_leave_others_of_their_id(spark):
    # Made-up insults in made-up sentences.
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choices(["the", "river", "moves", "under", "old", "bridges", "every", "winter"], k=20))
    item = " ".join(f"question{i}" for i in range(20))
    known = [(i, f"{plain()} {'idiot ' * (i % 3 == 0)}{plain()}", "x") for i in range(60)]
    clean = [(None, plain(), "x"), (None, plain(), None), (900, plain(), "x")]
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    toxic = [(None, f"{plain()} idiot", "x"), (900, f"idiot {plain()}", "x")]
    got = toxicity.without_toxic(spark.createDataFrame(known + clean + toxic, schema), labels)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, clean + [r for r in known if r[0] % 3]))
    leaking = [(None, f"{plain()} {item}", "x"), (900, item, "x")]
    got = decontaminate.without_leaks(spark.createDataFrame(clean + leaking, schema), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, clean))
