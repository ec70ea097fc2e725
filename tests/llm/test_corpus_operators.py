"""The corpus operators against brute force on small made-up tables with odd rows."""

import random
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from starloom.llm import (decontamination, language_id, line_quality, main_text, mixing, quality_rules, queries,
                          repeated_text, secret_scan, simhash, token_counts)

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(random.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source, n_chars, score): made-up texts with copies, near copies, nulls, empty and one long text."""
    base = [prose(random.randint(5, 200)) for _ in range(40)]
    near = [t.replace(" ", "  ", 1) for t in base[:10]] + [t + " " + prose(1) for t in base[10:20]]
    long = "\n".join(prose(50) for _ in range(200))
    texts = [*base, *near, *base[:5], None, "", " \t\n", "a", long, long + " end", "é" * 60, "x " * 300]
    return [(i, t, random.choice(["aa", "bb", None]), random.choice(["s1", "s1", "s2", None]), len(t or ""), 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_simhash_groups(docs, rows, empty):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        grams = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
        hashes = [xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5, 7])
def test_near_links_lose_none(spark, max_bits):
    prints = {random.getrandbits(64) - (1 << 63) for _ in range(30)}
    for p in list(prints):
        prints |= {p ^ sum(1 << b for b in random.sample(range(63), k)) for k in range(1, 9)}
    found = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
    mask = (1 << 64) - 1
    assert set(map(tuple, found.collect())) == {
        (min(a, b), max(a, b)) for a, b in combinations(prints, 2) if ((a ^ b) & mask).bit_count() <= max_bits}


@pytest.mark.parametrize("full_bucket", [repeated_text.FULL_BUCKET_BYTES, 0])
def test_repeated_text_against_brute_force(spark, docs, rows, empty, monkeypatch, full_bucket):
    """Also where every bucket counts as too full, and with texts of few letters, NUL among them."""
    monkeypatch.setattr(repeated_text, "FULL_BUCKET_BYTES", full_bucket)
    nul = ["".join(random.choices(["\0", "\0\0\0", "a", "b" * 30], k=random.randint(1, 90))) for _ in range(30)]
    nul += ["\0" * 70, "\0" * 49 + "a", "a" + "\0" * 60, nul[0][20:] + "\0", "\0" + nul[1], "\1" * 60, "\0" * 300]
    more = [(1000 + k, t, None, None, len(t), 0.5) for k, t in enumerate(nul)]
    rows, docs = rows + more, docs.union(spark.createDataFrame(more, docs.schema))
    size, first, expected = repeated_text.MATCH_BYTES, {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone, new = bytearray(len(data)), []
        for k in range(len(data) - size + 1):
            if first.get(data[k:k + size], i) < i:
                gone[k:k + size] = b"\1" * size
            else:
                new.append(data[k:k + size])
        for window in new:
            first.setdefault(window, i)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in repeated_text.remove_repeated_text(docs).collect()} == expected
    assert sum(e[1] for e in expected.values()) > 1000
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_quality_rules(docs, rows, spark, empty):
    def counts(text):
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 1000 else set()
        return len(words), sum(len(w.decode()) for w in words), len(inside)

    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_repeat_words) for i, r in got.items()} == {i: counts(t) for i, t, *_ in rows}
    assert quality_rules.count_text(b"a b\n\na b\n x\na b\n\n")[3] == 2
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {i for i, r in got.items() if r.kept}
    # A made-up host whose documents nearly all fail takes its few passing ones with it; a small one is given the benefit of the doubt.
    judged = [("junk", k > 0) for k in range(100)] + [("good", k > 97) for k in range(100)] + [("new", True)] + [(None, True)]
    verdicts = quality_rules.host_verdicts(spark.createDataFrame(judged, "source string, failed boolean"))
    assert {r.source: r.host_rejected for r in verdicts.collect()} == {"junk": True, "good": False, "new": False}
    assert quality_rules.judge_documents(empty).count() == 0


def test_decontamination_finds_reordered_passages(spark, docs, empty):
    item, other = prose(60).split(), prose(40)
    moved = " ".join(item[30:] + ["between"] + item[:30]).upper().replace(" ", ", ")
    texts = [(1000, prose(50) + " " + moved), (1001, prose(80)), (1002, " ".join(item[:20])), (1003, other), (1004, None)]
    leaks = docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, other), (3, None), (4, "too short"), (2, other)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.n_tiles, r.covered_words) for r in decontamination.leaked_items(leaks, benchmark).collect()}
    assert found == {(1000, 1): (2, 60), (1003, 2): (1, 40)}
    assert decontamination.drop_leaked(leaks, benchmark).where("doc_id in (1000, 1003)").isEmpty()
    assert decontamination.leaked_items(empty, benchmark).count() == decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_decontamination_finds_short_items_and_unspaced_scripts(spark):
    """The items are made up for the test."""
    chinese, thai = "水在标准大气压下加热到一百摄氏度时会沸腾。", "น้ำเดือดที่อุณหภูมิหนึ่งร้อยองศาเซลเซียส"
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, chinese), (3, thai), (4, "沸腾"), (5, "?!"), (6, None)], "item_id int, text string")
    docs = spark.createDataFrame([
        (1, "who wrote hamlet"), (2, "Q: Who wrote “x”? Who wrote Hamlet? Who wrote Hamlet?"), (3, "Hamlet, who wrote"), (4, f"问题:{chinese}答案"),
        (5, f"ก {thai} ข"), (6, "今天天气很好,我们去公园散步"), (7, "")], "doc_id int, text string")
    found = {(r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert found == {(1, 1, 1, 1.0), (2, 1, 1, 1.0), (4, 2, 1, 1.0), (4, 4, 1, 1.0), (5, 3, 1, 1.0)}


def test_secrets(spark):
    # Made-up credentials.
    key, digits = "AKIA" + "Q" * 16, "0123456789abcdef" * 2
    text = f'é Password = "hunter2hunter2" token:short {key} {digits} api_key=\'{digits}\' AKIASHORT'
    table = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "nothing")], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(table).collect()}
    spans = [(kind, text[start:end]) for kind, start, end in found.pop(1)]
    assert spans == [("assign", 'Password = "hunter2hunter2'), ("access", key), ("hex", digits), ("assign", f"api_key='{digits}"), ("hex", digits)]
    assert found == {2: [], 3: [], 4: []}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table).collect()}
    assert clean[1] == "é [secret]\" token:short [secret] [secret] [secret]' AKIASHORT" and clean[2] is None and clean[4] == "nothing"


def test_redaction_leaves_no_key_material(spark):
    """The keys are random letters made up for the test."""
    draw = random.Random(5)
    lines = ["".join(draw.choices("ABCDefgh0123+/", k=n)) for n in (64, 64, 64, 10)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    texts = {
        "a [secret] z.": f"a {chr(10).join([begin, *fields, *lines, end])} z.",
        "b [secret]": "b " + "\n".join([begin, *fields, *lines]),
        "d [secret]\n\nNext. [secret]": "d " + "\n".join([begin, *lines]) + "=\n\nNext. " + "\r\n".join([begin, *lines, end]),
        "e '[secret]'": "e '" + "\\n".join([begin, *lines, end]) + "'",
        "f [secret] is how it starts.": f"f {begin} is how it starts.",
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert all(r.doc_id == r.text for r in secret_scan.redact_secrets(table).collect())


def test_mix(docs, empty):
    got = mixing.mix(docs).toPandas()
    assert len(got) == docs.count() and (got["taken"] <= 2 * got["size"]).all()
    for _, source in got.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= mixing.BLOCK_WORDS
    assert abs(got.groupby("source", dropna=False)["target"].first().sum() - 1.5 * got["size"].sum()) < 1e-6
    assert dict(zip(got["doc_id"], got["taken"])) == {r.doc_id: r.taken for r in mixing.mix(docs.repartition(5)).collect()}
    assert mixing.mix(empty).count() == 0


def test_apportionment_by_highest_quotients(spark):
    for seats in (0, 1, 7, 100, 1000):
        votes = [random.choice([0, 1, 5, 50, 1000]) * random.random() for _ in range(30)] + [3.0]
        expected = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda k: (votes[k] / (2 * expected[k] + 1), -k))
            expected[best] += 1
        parties = spark.createDataFrame([(k, v, seats) for k, v in enumerate(votes)], "k int, votes double, seats long")
        assert {r.k: r.quota for r in mixing.apportion(parties, "votes", "seats", order=["k"]).collect()} == dict(enumerate(expected))


def test_token_counts(spark, docs, rows):
    scores = token_counts.piece_scores({b"ab": 0, b"abc": 1, b"cd": 2, b" a": 3, b"bcde": 4})

    def pieces(token):
        best = [(0.0, 0)]
        for end in range(1, len(token) + 1):
            best.append(max((best[k][0] + scores[token[k:end]], best[k][1] - 1) for k in range(end) if token[k:end] in scores))
        return -best[-1][1]

    tokens = {bytes(random.choices(b"abcde ", k=random.randint(1, 9))) for _ in range(500)}
    assert token_counts.TrieCounter(scores).count(tokens) == {t: pieces(t) for t in tokens}
    got = dict(map(tuple, token_counts.count_tokens(docs, {b"ab": 0}).collect()))
    assert len(got) == len(rows) and all((got[i] == 0) == (not t) for i, t, *_ in rows)


def test_main_text(spark):
    html = ("<html><head><title>t</title></head><body><nav>menu</nav><header>top</header><div class='x1'>{same}</div><div class=post>"
            "<h1>{n} Title</h1><p>One &amp; <b>t</b>wo<p>three\n four</div><div id='comments'>no</div><footer>f</footer><script>'</p>'</script>")
    pages = [(k, "http://a.example/" + str(k), html.format(same="We use small files.", n=k)) for k in range(60)]
    pages += [(100, None, html.format(same="kept", n=1)), (101, "http://b.example", None), (102, "x", "plain <b"), (103, "//c.example", "")]
    got = dict((r.page_id, r.text) for r in main_text.main_texts(spark.createDataFrame(pages, "page_id int, url string, html string")).collect())
    assert got == {**{k: f"{k} Title One & two three four" for k in range(60)}, 100: "kept 1 Title One & two three four", 101: "", 102: "plain", 103: ""}


def _texts(spark, html, pages):
    """The main texts of pages made up for the test, whose texts differ where ``html`` has {n}."""
    rows = [(k, "http://a.example/" + str(k), html.format(n=prose(30))) for k in range(pages)]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    return [(got[k], html) for k, _, html in rows]


def test_site_wide_notices_without_names_go(spark):
    html = "<body><div>Same notice.</div><div>{n}</div><ul><li>Same item.<li>{n}</ul></body>"
    assert all("Same" not in text and text.split() == main_text.Page(page.replace("Same notice.", "").replace("Same item.", "")).main_text(set()).split()
               for text, page in _texts(spark, html, 30))


@pytest.mark.parametrize("pages", [2, 5])
def test_notices_of_small_hosts_go(spark, pages):
    texts = _texts(spark, "<body><div class=x1>Same notice.</div><div class=x2>{n}</div></body>", pages)
    assert all(text and "Same" not in text for text, _ in texts)


def test_a_text_on_two_pages_stays(spark):
    text = prose(100)
    assert all(text in got for got, _ in _texts(spark, f"<body><div>{text}</div><div>{{n}}</div></body>", 2))


@pytest.mark.parametrize("html, text", [
    ('<div class="layout has-sidebar"><div class="sidebar">no</div><article>The text.</article></div>', "The text."),
    ('<article class="post comments-open">The text.</article>', "The text."),
    ('<div class="sidebar"><main>The text.</main></div>', "The text."),
    ('<div class="post comments-open">The text.</div><div class="site-ad">no</div>', "The text."),
    ('<article>The text.</article><section class="comments"><article class="comment">no</article></section>', "The text."),
])
def test_furniture_words_do_not_cost_the_main_text(html, text):
    assert main_text.Page(html).main_text(set()) == text


@pytest.mark.parametrize("html, text", [
    ("<form id=f1><input type=hidden><div>Long text of the page.</div></form>", "Long text of the page."),
    ("<form><article>The text.</article><div>beside</div></form>", "The text."),
    ("<article>The text.</article><form>Subscribe to a letter with a long name</form>", "The text."),
    ("<form><article>The text.</article><div class=comments><article>no</article></div></form>", "The text."),
    (f"<article>Teaser</article><div>{'The text. ' * 9}</div>", "Teaser" + " The text." * 9),
])
def test_forms_and_teasers_do_not_cost_the_main_text(html, text):
    assert main_text.Page(html).main_text(set()) == text


def test_changing_adverts_without_names_go(spark):
    """Made-up pages: 120 articles, 40 of them copies of one, below 30 adverts that take turns; the article has a tag of its own or not."""
    adverts = [prose(12) for _ in range(30)]
    copied, articles = prose(80), [prose(80) for _ in range(120)]
    pages = []
    for k in range(240):
        article = copied if k % 3 == 0 else articles[k % 120]
        tag = "article" if k < 120 else "div"
        pages.append((k, f"http://{tag}.example/{k}", f"<div>{adverts[k * 7 % 30]}</div><{tag}><h2>Summary</h2><p>{article}</p></{tag}>", f"Summary {article}"))
    table = spark.createDataFrame(pages, "page_id int, url string, html string, expected string")
    assert {r.page_id: r.text for r in main_text.main_texts(table).collect()} == {k: expected for k, _, _, expected in pages}


def test_small_sources_meet_their_targets(spark):
    rows = [(20 * s + k, f"s{s:02}", "w") for s in range(60) for k in range(20)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id int, source string, text string")).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(got) == 60 and all(abs(r.taken - r.target) <= 2 for r in got)


def test_short_items_cost_only_documents_made_of_them(spark):
    docs = spark.createDataFrame([(1, "The cat sat on the mat"), (2, "The"), (3, "the, the dog"), (4, None)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, "The")], "item_id int, text string")
    assert {r.doc_id for r in decontamination.leaked_items(docs, benchmark).collect()} == {1, 2, 3}
    assert {r.doc_id for r in decontamination.drop_leaked(docs, benchmark).collect()} == {1, 3, 4}


def test_long_labelled_texts_are_learnt_from_in_part(spark):
    long = "\n".join(f"line {k}" for k in range(1_000_000))
    part = line_quality.excerpt(long.encode(), 100)
    assert part.count(b"\n") == 99 and part in long.encode() and line_quality.excerpt(b"a\nb", 2) == b"a\nb" and line_quality.excerpt(None, 2) is None
    docs = spark.createDataFrame([(1, long), (2, "### $$$ ###"), (3, None)], "doc_id int, text string")
    model = line_quality.learn(docs, spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id int, quality int"))
    assert model.score(b"line 5\nline 6") > 0.5 > model.score(b"### $$$ ###")


QUERIES = ("quality_scores", "languages", "repeated_passages", "near_duplicates", "benchmark_leaks", "page_texts", "secrets", "source_mix", "quality_verdicts")


@pytest.fixture(scope="module")
def folders(spark, odd_dir, tmp_path_factory):
    """The odd tables three times: as they are, with further columns whose names the operators might use themselves, and without rows."""
    root = tmp_path_factory.mktemp("tables")
    names = ("quality", "_id", "id", "_c", "counts", "_copy", "copy", "_leaked", "leaked", "_rejected", "host", "taken", "size", "label", "paths", "draw")
    for table in ("documents", "labels", "pages", "benchmark"):
        rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        more = rows.select("*", *[F.lit("x").alias(name) for name in names if name not in rows.columns])
        for kind, data in (("plain", rows), ("more", more), ("empty", rows.limit(0))):
            data.write.parquet(f"{root}/{kind}/{table}.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES)
def test_further_columns_change_nothing_and_empty_tables_give_no_rows(spark, folders, query):
    run = getattr(queries, query)
    plain, more, empty = (run(spark, f"{folders}/{kind}") for kind in ("plain", "more", "empty"))
    rows = lambda result: sorted(map(repr, result.collect()))
    assert plain.columns == more.columns == empty.columns and rows(plain) == rows(more) and rows(empty) == []


def test_pipeline_with_further_columns_and_without_rows(spark, folders):
    plain, more, empty = (corpus_pipeline.run(spark, f"{folders}/{kind}") for kind in ("plain", "more", "empty"))
    rows = lambda result: sorted(map(repr, result.select(plain.columns).collect()))
    assert {"_id", "_c", "_copy", "_leaked", "_rejected", "host"} < set(more.columns) and rows(plain) == rows(more) and rows(empty) == []


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    table = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    languages = queries.languages(spark, tables).join(table("documents").select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert languages.where("lang = lang_pred").count() > 0.97 * languages.count()
    quality = queries.quality_scores(spark, tables).join(table("labels"), "doc_id").where("held_out")
    assert quality.where("predicted = quality").count() > 0.95 * quality.count()


def test_odd_texts_have_defined_scores(docs, rows, empty):
    profiles = language_id.learn_profiles(docs)
    got = {r.doc_id: r for r in language_id.identify_languages(docs, profiles).collect()}
    assert all((got[i].lang_pred == "und") == (not any(c.isalpha() for c in t or "")) for i, t, *_ in rows)
    assert {r.lang_pred for r in language_id.identify_languages(docs, language_id.learn_profiles(empty)).collect()} == {"und"}
    model = line_quality.learn(docs, docs.select("doc_id", F.lit(1).alias("quality")).limit(0))
    assert {r[0] for r in docs.select(line_quality.quality_score(F.col("text"), model)).collect()} == {0.5}


def test_pipeline_and_queries_on_odd_tables(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == [*documents.columns, "taken"] and 0 < result.count() <= documents.count()
    digest = queries.secrets(spark, odd_dir).where("n_assign + n_access + n_hex = 0").select("base_sha256").distinct().collect()
    assert [r[0] for r in digest] == [sha256(b"").hexdigest()]
