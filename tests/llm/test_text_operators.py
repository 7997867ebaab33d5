"""The text operators on small made-up rows, each against a brute-force version or an exact round trip."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash

from embag.llm import chats, decontaminate, html_text, language_id, sentencepieces, simhash, url_filter

SCHEMA = "doc_id long, text string, lang string, fingerprint string, words int"


def made_up(n, words, rng, size=30):
    return [" ".join(rng.choice(words) for _ in range(size)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    plain = made_up(12, words, rng, 200)
    near = [t + " end" for t in plain[:4]]
    return [None, "", "  ", "One", "one", "é 漢字\t\n x", *plain, *near, plain[0], "a b " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def brute_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(docs, texts):
    marks = [brute_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 2) for i in range(len(texts))]
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_copies(docs).collect()}
    assert found == {i: (marks[i], group[i]) for i in range(len(texts))}
    kept = simhash.drop_near_copies(docs)
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == docs.columns
    assert simhash.near_copies(docs.limit(0)).count() == 0


def brute_overlap(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, met = split(text), set(), []
    for name, item in items:
        own = split(item)
        n = min(window, len(own))
        spans = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        at = [i for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in spans]
        hit.update(k for i in at for k in range(i, i + n))
        met += [str(name)] if at else []
    return len(words), len(hit), sorted(met)


def test_benchmark_overlap_matches_brute_force(spark, docs, texts):
    part = " ".join(texts[7].split()[20:45])
    items = [(1, part), (2, "ONE"), (3, None), (4, ""), (10, "a b a b"), (11, texts[8]), (12, "never seen anywhere"), (2, "w1 w2 w3 w4")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_overlap(docs, table).collect()}
    assert found == {i: brute_overlap(t, items) for i, t in enumerate(texts)}
    assert decontaminate.drop_contaminated(docs, table.limit(0)).count() == len(texts)


def test_languages_on_unseen_texts(spark):
    rng = random.Random(4)
    lexicon = {"xx": ["kato", "miru", "sane", "toki"], "yy": ["strumpf", "knacht", "bergs", "wurd"]}
    rows = [(i, t, lang) for lang, words in lexicon.items() for i, t in enumerate(made_up(20, words, rng))]
    known = spark.createDataFrame([*rows, (99, None, "xx"), (98, "zz", None)], "doc_id long, text string, lang string")
    prototypes = language_id.learn_prototypes(known)
    asked = spark.createDataFrame([("miru toki kato",), ("wurd knacht",), (None,), ("12 !",), ("",)], "text string")
    found = [r.language.lang for r in language_id.with_language(asked, prototypes).collect()]
    assert found == ["xx", "yy", "und", "und", "und"]
    assert language_id.learn_prototypes(known.limit(0)) == {}


def test_language_filter_leaves_clashing_columns(spark):
    rows = spark.createDataFrame([(i, "the cat sat on the mat", "en", "own", "mine") for i in range(3)] + [(9, "12 34", "en", "own", "mine")],
                                 "doc_id long, text string, lang string, language string, row string")
    kept = language_id.drop_unknown_language(rows).collect()
    assert {r.doc_id for r in kept} == {0, 1, 2} and {(r.language, r.row) for r in kept} == {("own", "mine")}


def test_pieces_equal_the_reference_and_decode_back(docs, texts):
    path = sentencepieces.default_model_path()
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepieces.encode_documents(docs, path)
    for row in encoded.collect():
        text = texts[row.doc_id]
        assert row.token_ids == (None if text is None else reference.encode(text)), row.doc_id
        assert row.round_trip == (None if text is None else reference.decode(row.token_ids) == text), row.doc_id


def test_pieces_of_texts_with_the_marker_in_them():
    model = sentencepieces.PieceModel(sentencepieces.default_model_path())
    texts = ["a▁b", "▁", "  a  b ", "x ▁ ▁▁", "", "a b a", "é\x00\U0001f600"]
    ids, sizes, same = model.encode(texts)
    ends = np.cumsum(sizes).tolist()
    found = [ids[end - n:end].tolist() for end, n in zip(ends, sizes.tolist(), strict=True)]
    assert found == [model.reference.encode(t) for t in texts]
    assert same == [model.decode(i) == t for i, t in zip(found, texts, strict=True)]
    assert same == ["▁" not in t for t in texts]


def test_decoding_gives_the_texts_back(docs, texts):
    path = sentencepieces.default_model_path()
    encoded = sentencepieces.encode_documents(docs, path)
    decoded = {r.doc_id: r.text for r in sentencepieces.decode_documents(encoded, path).collect()}
    assert decoded == dict(enumerate(texts))


def test_url_rules_and_learned_verdicts(spark):
    rows = [(i, f"http://{'spam' if i % 2 else 'good'}{i}.example.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(200)]
    odd = [(900, None), (901, "no scheme"), (902, "http://A.Example.ORG/es/1?x=/en/"), (903, "http://xorg/fr/"), (904, "http://example.org/en/12")]
    urls = spark.createDataFrame([*rows, *odd], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(urls).collect()}
    assert len(found) == 205 and found[1][2:] == ("com/de/", "block") and found[2][2:] == ("com/fr/", "allow")
    assert found[900][:3] == found[901][:3] == ("", "", None)
    assert found[902] == ("a.example.org", "/es/1", "example.org/es/", "block") and found[903][2] is None
    assert found[904][2:] == ("example.org/en/1", "block")
    assert url_filter.judge_urls(urls.limit(0)).count() == 0


def test_snapshots_of_longer_conversations_are_dropped(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (4, 0, "user", "hello"), (5, 0, None, None), (None, 0, "user", "lost"), (4, 0, "user", "hello")]
    found = {r.conv_id: r.text for r in chats.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {2, 4, 5}
    assert found[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"


def test_main_text_leaves_out_boilerplate():
    page = ("<title>T</title><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1>"
            "<p>First  <b>bold</b> paragraph\nwith words.<p>Second.</article><div id=comments><p>I agree with all of it.</p></div><footer>c</footer>")
    assert html_text.main_text(page) == "A & B\nFirst bold paragraph with words.\nSecond."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>x</script>") == ""


def test_names_on_the_whole_page_hide_nothing():
    text = "This is a long sentence about the weather of today."
    for name in ("has-sidebar", "menu-open", "page-navigation"):
        for page in (f"<div><p>{text}</p></div>", f"<article><p>{text}</p></article>"):
            assert html_text.main_text(f"<html id='{name}'><body class='{name}'>{page}</body></html>") == text


def test_hidden_elements_without_end_tags_hide_only_themselves():
    text = "This is a long sentence about the weather of today."
    head = "<html><head><meta charset='utf-8'><title>Name</title>\n"
    for page in (f"{head}<body><p>{text}</p>", f"{head}<p>{text}</p>", f"{head}{text}", f"{head}<b>{text}</b>", f"{head}</head><body><p>{text}",
                 f"<title>Name</title><p>{text}", f"{head}<noscript><img src='x'></noscript><style>p {{}}</style><body>{text}",
                 f"<body><div><button>Go<p>{text}</p></div>", f"<div>\n <select><option>One<option>Two<p>{text}</p></div>",
                 f"<div><button><div>Go</div> there</button><p>{text}</p></div>"):
        assert html_text.main_text(page) == text, page


def test_minimum_cut_matches_brute_force():
    rng = random.Random(6)
    for _ in range(50):
        n = rng.randint(1, 7)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(i - 1, i, rng.random()) for i in range(1, n)] + [(0, n - 1, 0.5)] * (n > 2)
        cost = lambda keep: (sum(max(o, 0) if not k else max(-o, 0) for o, k in zip(odds, keep, strict=True))
                             + sum(c for a, b, c in edges if keep[a] != keep[b]))
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(odds, edges)) == pytest.approx(best)


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert 0.5 * before < corpus_pipeline.run(spark, data_dir).count() <= before
