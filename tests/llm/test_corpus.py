"""Corpus operators against brute force, on small rows made up for these tests.

They include null, empty and blank texts, repeated texts, a long text, and
columns whose names the operators use themselves.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tonal.llm import byte_pairs, fingerprints, languages, line_quality, near_duplicates, packing, page_text
from tonal.llm import repeated_passages, text_scores, toxicity
from tonal.llm.context_trees import trained_tree
from tonal.llm.vocabulary import default_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    first, passage = prose(120), prose(60)
    near = first.split()
    near[50] = "changed"
    return [first, None, "", " \n\t ", first, " ".join(near), f"{prose(30)} {passage}\n{prose(40)}", f"{passage} {prose(20)}",
            "one", "one", "two words", prose(5000), prose(49), f"{prose(10)}. {prose(10)}!\n{prose(10)}.\n{prose(10)}.",
            f"É à <|endoftext|> 漢字 {prose(15)}"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", "y", 1, True, "en" if i % 2 else "fr") for i, text in enumerate(_texts())]
    return spark.createDataFrame(
        rows, "doc_id long, text string, word string, block string, n int, learn boolean, lang string")


def _sets(size):
    for text in _texts():
        words = WORD.findall((text or "").lower())
        size_ = min(size, len(words))
        yield {tuple(words[i:i + size_]) for i in range(len(words) - size_ + 1)} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = list(_sets(3))
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]


def test_repeated_passages_equal_a_scan_of_all_windows(docs):
    seen, found = {}, {r["doc_id"]: r for r in repeated_passages.without_repeats(docs, 50).collect()}
    for i, text in enumerate(_texts()):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        assert found[i]["n_removed"] == len(gone)
        assert found[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_byte_pairs_equal_the_tokenizers_library_and_decode_back(docs):
    from tokenizers import Tokenizer

    vocabulary = default_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    tokens = byte_pairs.encoded(docs, vocabulary)
    found = {r["doc_id"]: r["ids"] for r in tokens.collect()}
    back = {r["doc_id"]: r["text"] for r in byte_pairs.decoded(tokens, vocabulary).collect()}
    for i, text in enumerate(_texts()):
        assert found[i] == library.encode(text or "", add_special_tokens=False).ids
        assert back[i] == (text or "")


def test_packed_sequences_hold_every_token_once(docs):
    vocabulary = default_vocabulary()
    rows = packing.packed_sequences(docs, vocabulary, end_id=2, capacity=256).collect()
    places, sizes = {}, {r["doc_id"]: 0 for r in rows}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == sizes[r["doc_id"]]
        sizes[r["doc_id"]] += r["length"]
        assert r["piece"] == 0 or r["length"] == 256
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    counts = {r["doc_id"]: len(r["ids"]) + 1 for r in byte_pairs.encoded(docs, vocabulary).collect()}
    assert sizes == counts
    assert len(places) <= -(-sum(counts.values()) // 256) + 2


def _paragraphs(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r[0]: set(r[1]) for r in rows.select("text", fingerprints.paragraphs(rows["text"])).collect()}


def test_fingerprints_measure_shared_paragraphs(spark, docs):
    texts = [t or "" for t in _texts()]
    pairs = zip(texts, texts[1:] + texts[:1], strict=True)
    cut = _paragraphs(spark, texts + [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in pairs]).get
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    rows = {r["doc_id"]: r for r in fingerprints.revision_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        after, half = texts[(i + 1) % len(texts)], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["near_edited"] == pytest.approx(share(cut(text), cut(edited)))
        assert rows[i]["near_next"] == pytest.approx(share(cut(text), cut(after)))
    assert rows[0]["fingerprint"] == rows[4]["fingerprint"]


def test_lookup_tables_give_back_every_differing_digest(spark):
    rng = random.Random(3)
    digest = lambda: rng.randint(-2**63, 2**63 - 1)
    rows = []
    for i, (both, a, b) in enumerate([(0, 0, 0), (5, 0, 0), (0, 1, 0), (9, 1, 1), (0, 40, 2), (300, 3, 5), (20, 900, 700)]
                                     + [(2, 3, 3)] * 150):
        shared = [digest() for _ in range(both)]
        rows.append((i, shared + [digest() for _ in range(a)], [digest() for _ in range(b)] + shared))
    pairs = spark.createDataFrame(rows, "nr int, a array<long>, b array<long>")
    found = {r["nr"]: r for r in fingerprints.differences(pairs, ["nr"], each=True).collect()}
    counts = {r["nr"]: r["n_different"] for r in fingerprints.differences(pairs, ["nr"]).collect()}
    for i, a, b in rows:
        only_a, only_b = set(a) - set(b), set(b) - set(a)
        assert counts.get(i, 0) == len(only_a) + len(only_b)
        if only_a or only_b:
            assert set(found[i]["only_a"]) == only_a and set(found[i]["only_b"]) == only_b


def test_repeated_rows_have_fingerprints_of_their_own(spark):
    rows = [(1, "One line.\nAnother line.", "x"), (1, "One line.\nAnother line.", "x"), (None, "A text.", "y"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    found = fingerprints.revision_fingerprints(docs).collect()
    assert sorted(r["n_chars"] for r in found) == [0, 7, 23, 23]
    assert len({r["fingerprint"] for r in found if r["doc_id"] == 1}) == 1


def test_half_kept_texts_are_alike_in_any_script(spark):
    rng = random.Random(11)
    letters = ["abdeilmnorstu", "абвгдеиклмнорст", "აბგდევზთიკლმნ", "अआइकखगचजटतनपमरल"]
    texts = [" ".join("".join(rng.choices(a, k=rng.randint(2, 7))) for _ in range(120)) for a in letters]
    texts += ["".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(400)),
              " ".join("The " + "".join(rng.choices("abdeilmnorstu", k=30)) + "." for _ in range(20))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in fingerprints.revision_fingerprints(rows).collect():
        assert 0.15 < r["near_edited"] < 0.6 and r["near_next"] == 0


def test_quality_counts_repeated_words_and_drops_navigation(spark):
    good = "The river rose again last night, and the lower town woke to find its cellars full of water."
    rows = [(0, good), (1, "Home | World | Sport | Music | Film | Books | Food | Travel | Jobs | Cars | Help"),
            (2, " ".join(["a b c d e f"] * 4)), (3, None), (4, f"{good}\nAll rights reserved"), (5, f"{good}\n{good}")]
    found = {r["doc_id"]: r for r in line_quality.judged_documents(spark.createDataFrame(rows, "doc_id long, text string"))
             .collect()}
    assert [found[i]["kept"] for i in range(6)] == [True, False, False, False, True, False]
    assert found[2]["n_repeat_words"] == 24 and found[5]["n_dup_lines"] == 1 and found[3]["n_words"] == 0


def test_languages_of_mixed_text_come_as_spans(spark):
    english, russian = "the house and the river are by the old town ", "дом и река у старого города на юге страны "
    german = "das haus und der fluss liegen bei der alten stadt "
    rows = [(i, t * 8, lang) for i, (t, lang) in enumerate([(english, "en"), (russian, "ru"), (german, "de")])]
    schema = "doc_id long, text string, lang string"
    model = languages.trained_model(spark.createDataFrame(rows, schema))
    tests = [(0, english * 2 + german, None), (1, russian, None), (2, None, None), (3, "12 %", None), (4, "", None)]
    found = {r["doc_id"]: r for r in languages.language_spans(spark.createDataFrame(tests, schema), model).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["en", "ru", "und", "und", "und"]
    assert [(s["start"], s["length"], s["lang"]) for s in found[0]["spans"]] == [(0, 20, "en"), (20, 10, "de")]


def test_languages_in_any_script_are_told_apart(spark):
    texts = {"en": "the house and the river are by the old town ", "ka": "სახლი და მდინარე ძველ ქალაქთან არის ",
             "hy": "տունը և գետը հին քաղաքի մոտ են ", "am": "ቤቱ እና ወንዙ በአሮጌው ከተማ አጠገብ ናቸው "}
    rows = spark.createDataFrame([(i, t * 8, lang) for i, (lang, t) in enumerate(texts.items())],
                                 "doc_id long, text string, lang string")
    block = [t.encode() for t in texts.values()]
    assert languages.labelled(block, languages.trained_model(rows))[0].to_pylist() == list(texts)
    names, scores, _ = languages.labelled(block, languages.trained_model(rows.where("lang = 'en'")))
    assert names.to_pylist() == ["en"] * 4 and [x > 0.5 for x in scores.to_pylist()] == [True, False, False, False]


def test_language_path_equals_a_plain_search_over_all_paths():
    rng = np.random.default_rng(3)
    scores = rng.normal(0, 3, (12, 3)).astype(np.float32)
    texts_at, found = np.array([0, 5, 5, 6, 12]), []
    for a, b in zip(texts_at[:-1], texts_at[1:], strict=True):
        paths = itertools.product(range(3), repeat=b - a)
        switches = lambda path: sum(x != y for x, y in zip(path, path[1:]))
        found += max(paths, key=lambda p: sum(scores[a + i, x] for i, x in enumerate(p)) - languages.SWITCH_PENALTY * switches(p))
    assert languages.best_path(scores, texts_at).tolist() == found


def test_hundreds_of_languages_keep_their_numbers():
    scores = np.full((300, 300), -50, np.float32)
    np.fill_diagonal(scores, 0)
    assert languages.best_path(scores, np.arange(301)).tolist() == list(range(300))


def test_disguised_insults_are_restored_and_scored(spark):
    rng = random.Random(3)
    words = ["river", "house", "town", "water", "night", "bridge", "street", "mayor", "cellar", "stone"]
    rows = [(i, " ".join(rng.choices(words, k=20) + ["idiot", "moron"] * (i % 2))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.trained_model(docs, labels)
    assert toxicity.restored("1d10t", model) == "idiot"
    tests = [(0, "the river idi0t and m0ron by town"), (1, "the river house by town"), (2, None), (3, "you i d i o t moron")]
    found = {r["doc_id"]: r["score"] for r in
             toxicity.toxicity_scores(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert found[0] > 0.7 and found[3] > 0.7 and found[1] < 0.5 and found[2] < 0.5


def test_combined_disguises_are_found():
    # Disguised words made up for this test.
    words = ["m 0 r 0 n", "1 d 1 o t", "idi07", "m-0-r-0-n", "l053r"]
    for word in words:
        data = np.frombuffer(f"the {word} of 1990 or 2024-01-10, town! 1 2 3 4 5".encode(), np.uint8)
        assert [x.replace(" ", "") for _, x in toxicity._disguised(data)] == [word.replace(" ", "")]


def test_text_probabilities_add_up_and_prefer_known_text(docs):
    tree = trained_tree(docs)
    code = np.uint64(int.from_bytes(b"the "))
    following = (code << np.uint64(8)) + np.arange(256, dtype=np.uint64)
    assert (10 ** tree.log_probability(following)).sum() == pytest.approx(1)
    found = {r["doc_id"]: r for r in text_scores.corpus_scores(docs, docs["doc_id"] != 8, tree).collect()}
    tokens = [[*WORD.findall((t or "").lower()), None] for t in _texts()]
    known = [w for i, own in enumerate(tokens) if i != 8 for w in own]
    size = len(known) + len(set(known)) + 0.0
    for i, own in enumerate(tokens):
        base = sum(np.log10((known.count(w) + 1) / (size + 1)) for w in own[:200])
        assert found[i]["n_tokens"] == len(own) and found[i]["train_tokens"] == len(known)
        assert len(own) > 200 or found[i]["base_score"] == pytest.approx(base)


def test_rare_contexts_are_learned_beside_much_other_text(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=20_000))) for i in range(50)] + [(50, "zyxwv")]
    tree = trained_tree(spark.createDataFrame(rows, "doc_id long, text string"))
    seen, unseen = 10 ** tree.log_probability([int.from_bytes(b"zyxwv"), int.from_bytes(b"zyxwq")])
    assert seen > 0.05 and seen > 5 * unseen


def test_page_text_leaves_out_what_stands_beside_the_article(spark):
    prose = "The river rose again last night, and the town woke to find its cellars full. By noon it was dry."
    page = (f"<html><head><title>x</title></head><body><nav><a href='/'>Home</a></nav><article><h1>High &amp; dry</h1>"
            f"<p>{prose}<br>More\n text.<p><b>Last</b>ing</article><div class='comments'><p>{prose}</p></div>"
            "<footer>&copy; The Paper</footer></body></html>")
    rows = spark.createDataFrame([(0, "u", page), (1, None, None), (2, "u", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extracted(rows).collect()}
    assert found == {0: f"High & dry {prose} More text. Lasting", 1: "", 2: ""}


@pytest.mark.parametrize("count", [1, 3, 12, 200])
@pytest.mark.parametrize("text", ["It rained.", "The river rose again last night, and the lower town woke to find its cellars full."])
def test_articles_of_any_number_of_paragraphs_come_out_whole(count, text):
    paragraphs, menu = f"<p>{text}</p>" * count, "<div><ul><li><a href='/a'>World</a></li><li><a href='/b'>Sport</a></li></ul></div>"
    for before, after in (("<article>", "</article>"), ("<div><div>", "</div></div>"), ("<main><section>", "</section></main>")):
        html = f"<body>{menu}{before}{paragraphs}{after}<footer>&copy; The Paper</footer></body>"
        assert page_text.main_text(html, page_text.default_model()) == " ".join([text] * count)


def test_marginals_equal_enumeration():
    html = "<body><div class='post'><p>It rained.</p><div class='ad'>Buy now</div></div><section>Home<ul><li>x</li></ul></section></body>"
    nodes, _ = page_text.parse(html)
    model = page_text.default_model()
    own = [sum(model.weights.get(f, 0.0) for f in x) for x in page_text.features(nodes)]
    total, inside = 0.0, [0.0] * len(nodes)
    for labels in itertools.product((0, 1), repeat=len(nodes) - 1):
        labels, chance = (0, *labels), 1.0
        for i, node in enumerate(nodes[1:], 1):
            chance *= np.exp(own[i] * labels[i])
            if node.parent:
                likely = model.inside[labels[node.parent]]
                chance *= likely if labels[i] else 1 - likely
        total += chance
        inside = [x + chance * y for x, y in zip(inside, labels, strict=True)]
    assert page_text.marginals(nodes, model)[1:] == pytest.approx([x / total for x in inside[1:]])


def test_unclosed_elements_leave_the_article_whole():
    prose = "The river rose again last night, and the town woke to find its cellars full. By noon it was dry."
    text = lambda html: page_text.main_text(html, page_text.default_model())
    assert text(f"<head><title>x</title><body><article><p>{prose}</p></article>") == prose
    assert text(f"<article><p><svg class='i'/>{prose}</p><p>{prose}</p></article>") == f"{prose} {prose}"
    for tag in ("svg", "button", "iframe", "script"):
        assert text(f"<article><p>{prose}<{tag}>x<p>{prose}</article>") == f"{prose} {prose}"
    assert text(f"<article><p>{prose}<button><div>x</div></button></article>") == prose


def test_text_outside_all_blocks_can_be_the_article():
    prose = "The river rose again last night, and the town woke to find its cellars full. By noon it was dry."
    text = lambda html: page_text.main_text(html, page_text.default_model())
    article = "<br>".join([prose] * 8)
    whole = " ".join([prose] * 8)
    assert text(f"<body>{article}</body>") == whole
    assert text(f"<body><div class='menu'><a href='/'>Home</a></div>{article}</body>") == whole


def test_empty_tables_give_no_rows(docs):
    none, vocabulary = docs.where("false"), default_vocabulary()
    model = languages.trained_model(none)
    tree = trained_tree(none)
    for result in (near_duplicates.near_duplicate_groups(none), repeated_passages.without_repeats(none),
                   packing.packed_sequences(none, vocabulary, 2), byte_pairs.encoded(none, vocabulary),
                   fingerprints.revision_fingerprints(none), line_quality.judged_documents(none),
                   languages.language_spans(none, model), text_scores.corpus_scores(none, none["learn"], tree)):
        assert result.count() == 0
    assert {r["lang_pred"] for r in languages.language_spans(docs, model).collect()} == {"und"}
