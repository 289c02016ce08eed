"""Text operators against brute force, exact round trips and odd rows."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dyadflow.llm import bpe, chat, language, leaks, lines, near, pages, private, quality, repeats

SCHEMA = "doc_id long, text string, source string"


def words(n, tag="w"):
    return " ".join(f"{tag}{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, words(120), "a"), (2, words(120), "a"), (3, words(118) + " x y", "b"), (4, None, None), (5, "", "a"),
            (6, words(30, "q") + " " + words(60) + " end", "a"), (7, "one two", "a"), (8, "ONE two", "b")]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_brute_force(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs).collect()}
    assert got == {1: (116, 1), 2: (116, 1), 3: (116, 1), 4: (0, 4), 5: (0, 5), 6: (87, 6), 7: (1, 7), 8: (1, 7)}


def test_repeated_passages_match_brute_force(docs):
    text = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    for r in repeats.drop_repeats(docs).collect():
        own, gone = text[r.doc_id], set()
        earlier = {tuple(t[i:i + 50]) for d, t in text.items() if d < r.doc_id for i in range(len(t) - 49)}
        for i in range(len(own) - 49):
            if tuple(own[i:i + 50]) in earlier:
                gone |= set(range(i, i + 50))
        assert (r.n_removed, r.kept_text) == (len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))


def test_quality_counts(spark):
    df = spark.createDataFrame([(1, "a b c a b c d\n \na b\na b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality.measure(df).collect()}
    assert got == {1: (11, 11, 1, 6), 2: (0, 0, 0, 0)}


def test_symbols_are_measured_per_word(spark):
    # Made-up junk: a menu, and words with symbols stuck to them.
    texts = ["the and of | " * 20, "the lorem### ipsum of " * 20, "the lorem ipsum of " * 20]
    df = spark.createDataFrame([(i, " ".join(f"{w}{n}" if w.isalpha() and len(w) > 3 else w for n, w in enumerate(t.split()))) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.symbol_ratio for r in quality.measure(df).collect()}
    assert got == {0: 0.25, 1: 0.75, 2: 0.0}
    assert [r.ok for r in quality.measure(df).orderBy("doc_id").select(quality.passes([t for t in quality.THRESHOLDS if t[0] == "symbol_ratio"]).alias("ok")).collect()] == [False, False, True]


def test_lines_common_to_a_site_go(spark):
    df = spark.createDataFrame([(i, f"Menu\nown {i}", "s") for i in range(12)] + [(99, None, None)], SCHEMA)
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(df).collect()}
    assert got[3] == "own 3" and got[99] is None and len(got) == 13


def test_lines_on_a_tenth_of_the_pages_and_on_small_sites_go(spark):
    rows = [(i, ("Menu\n" if i % 10 == 0 else "") + f"own {i}", "large") for i in range(100)] + [(100 + i, f"Menu\nown {i}", "small") for i in range(4)]
    df = spark.createDataFrame(rows + [(200 + i, "one text\nin three copies", "mirror") for i in range(3)], SCHEMA)
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(df).collect()}
    assert got[10] == "own 10" and got[101] == "own 1" and got[201] == "one text\nin three copies"


def test_leaks_are_found_and_clean_documents_left(spark, docs):
    items = spark.createDataFrame([(1, words(30, "q")), (2, words(30, "z")), (3, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()] == [(6, 1)]


def test_leaks_equal_brute_force(spark):
    rng = random.Random(5)
    items = [[f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, 60))] for _ in range(12)]
    texts = []
    for k in range(60):
        passage = list(items[k % 12])
        for _ in range(k // 12):  # up to four changed words
            passage[rng.randrange(len(passage))] = "other"
        texts.append([f"v{rng.randrange(5000)}" for _ in range(30)] + passage + [f"v{rng.randrange(5000)}" for _ in range(30)])

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    def similarity(a, b):
        return sum((a & b).values()) / sum((a | b).values())

    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
            if max(similarity(shingles(item), shingles(t[at:at + len(item)])) for at in range(len(t) - len(item) + 1)) >= 0.8}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)] + [(90, None), (91, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, bench).collect()}
    assert got == want and len(want) > 12


def test_tree_encoding_equals_one_call():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    tok, whole = bpe.load(model), Tokenizer.from_str(model)
    for text in ("The 'quick' brown  fox's\n\n été " * 40, "abcdefgh" * 200, "''s''re" * 100, "ü漢🙂" * 90, " " * 300, "<|endoftext|>a" * 40,
                 "a\u00a0\u3000 b\x00\x85\u200b ½ ٣ क्षि \U0001f468\u200d\U0001f469 e\u0301\r\n\t " * 30):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert bpe.encode(tok, text).tolist() == bpe.encode(tok, text, piece=37).tolist() == ids
        assert tok.decode(ids) == whole.decode(ids, skip_special_tokens=False) == text


def test_text_without_spaces_is_joined_in_small_windows(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    tok, rng, windows = bpe.load(model), random.Random(5), []
    text = "".join(rng.choice("etaoinshrdlu汉字é") for _ in range(200_000))
    whole = Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids
    placed = bpe._placed
    monkeypatch.setattr(bpe, "_placed", lambda tok, ids, start: windows.append(len(ids)) or placed(tok, ids, start))
    assert bpe.encode(tok, text, piece=20_000).tolist() == whole
    pieces = 16
    assert len(windows) >= 2 * pieces - 1 and max(windows[pieces:]) < 200


def test_token_ids_are_kept_and_decode_to_the_text(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = bpe.encode_texts(docs.withColumn("ids", F.lit("clashing")), file)
    assert tokens.columns == [*docs.columns, "ids"]
    whole = Tokenizer.from_file(file)
    for r in bpe.decode_ids(tokens, file).collect():
        assert r.ids == whole.encode(r.text or "", add_special_tokens=False).ids and r.decoded == (r.text or "")


def test_chats_read_back(spark):
    said = [(1, 0, "user", "a <|turn|> \\p \\\\ <\\p|"), (1, 1, "user", None), (1, 2, "assistant", "ok <|end|>")]
    df = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    got = chat.read_back(chat.format_chats(df)).first().turns
    assert [tuple(t) for t in got] == [(r, t or "") for _, _, r, t in said]


def test_loss_spans_cut_out_the_assistant_texts(spark):
    # A made-up conversation.
    said = [(1, 0, "system", "be kind"), (1, 1, "user", "hi 🙂 <|end|>"), (1, 2, "assistant", "é <|turn|> \\"), (1, 3, "assistant", "more"), (1, 4, "user", "bye"),
            (1, 5, "assistant", None), (2, 0, "user", "alone")]
    got = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()}
    assert [got[1].formatted[s.start:s.end] for s in got[1].loss_spans] == ["é <\\pturn|> \\\\", "more", ""] and got[2].loss_spans == []


def test_surrogates_are_consistent_and_distinct():
    # Made-up contact details.
    text, n = private.replace_private("Mail a.b@x.example.com or c.d@x.example.com or a.b@x.example.com, +1 (212) 555-0100", b"k")
    first, second, third = (w.strip(",") for w in text.split() if "@" in w)
    assert n == 4 and first == third != second and "a.b@" not in text and "555-0100" not in text


def test_whole_names_and_later_mentions_go():
    # Made-up people.
    for text, gone in (("Mr. John F. Smith came. Smith said that John's dog left.", "John F. Smith"), ("Herr Иванов. Иванов ушёл.", "Иванов иванов"),
                       ("Yesterday Susan Miller spoke. Miller left.", "Susan Miller"), ("Frau Dr. Eva von Stein rief an, Stein!", "Eva Stein"),
                       ("El señor García López llegó. López habló.", "García López")):
        out, n = private.replace_private(text, b"k")
        assert n >= 2 and not any(w in out for w in gone.split())
        assert private.replace_private(text, b"k")[0] == out
    assert private.replace_private("Mr. and Mrs. are titles. Die Frau ist da.", b"k") == ("Mr. and Mrs. are titles. Die Frau ist da.", 0)


def test_surrogates_keep_the_script_and_always_end():
    # Made-up contact details.
    for text in ("почта@почта.рф", "２１２５５５０１００", "_@_._"):
        out, n = private.replace_private(text, b"k")
        assert n == 1 and out != text
    assert not any(c.isascii() and c.isalpha() for c in private.replace_private("почта@почта.рф", b"k")[0])


def test_texts_that_hold_their_own_surrogates_stay_distinct():
    # Made-up contact details.
    for value in ("+1 (212) 555-0100", "10.20.30.40", "anna@mail.anna-roe.example"):
        twin = private.replace_private(value, b"k")[0]
        a, b = private.replace_private(f"{value} ; {twin}", b"k")[0].split(" ; ")
        assert a == twin != b != value


def test_whole_mail_domains_and_surnames_are_consistent():
    # Made-up people.
    out = private.replace_private("info@mail.anna-roe.example", b"k")[0]
    assert "anna" not in out and "mail" not in out and out.endswith(".example")
    assert private.replace_private("x@roe.co.uk", b"k")[0].endswith(".co.uk")
    names = [private.replace_private(f"{t} Smith", b"k")[0].split()[-1] for t in ("Dr.", "Mr.", "Mrs.", "Mr. John")]
    assert len(set(names)) == 1 and names[0] != "Smith"


def test_end_tags_may_be_left_out():
    text = "The harbour was quiet in the morning and the boats lay still. " * 3
    full = f"<html><head><title>T</title></head><body><p class='ad'>buy</p><p>{text}</p><ul><li>{text}</li><li>{text}</li></ul><p>{text}<br>end</p></body></html>"
    want = "\n".join([text.strip()] * 3 + [f"{text}end"])
    assert pages.main_text(full) == want
    for tags in (["</head>"], ["</p>"], ["</li>"], ["</head>", "</p>", "</li>", "</body>", "</html>"]):
        short = full
        for tag in tags:
            short = short.replace(tag, "")
        assert pages.main_text(short) == want


def test_page_text():
    html = "<title>T</title><nav>menu</nav><article><h1>A &amp; B</h1><p>One\n two<div class='comments'>no</div></article><footer>f</footer>"
    assert pages.main_text(html) == "A & B\nOne two" and pages.main_text(None) == ""


def test_page_regions_follow_the_text_not_the_article_tag():
    text = "The harbour was quiet in the morning and the boats lay still. " * 4
    links = "<ul>" + "".join(f"<li><a href='/{i}'>More news {i}</a></li>" for i in range(8)) + "</ul>"
    assert "harbour" in pages.main_text(f"<article><p>Teaser</p></article><div><p>{text}</p><p>{text}</p></div>")
    got = pages.main_text(f"<main><h1><a href='/'>Story</a></h1><p>{text}</p>{links}<p>{text}</p></main>")
    assert got == "\n".join(["Story", text.strip(), text.strip()])


def test_language_of_unseen_text(spark):
    model = language.train(["the cat and the dog"] * 20 + ["der Hund und die Katze"] * 20, ["en"] * 20 + ["de"] * 20)
    df = spark.createDataFrame([(1, "the dog and cat"), (2, "und der Hund"), (3, "123"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict(df, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_without_labels_every_language_is_undetermined(spark):
    df = spark.createDataFrame([(1, "the dog"), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in language.predict(df, language.train([], [])).collect()] == [(1, "und", 0.0, False), (2, "und", 0.0, False)]


def test_low_scores_are_not_accepted(spark):
    english, german = "the cat and the dog went home with the bird", "der Hund und die Katze gehen mit dem Vogel nach Haus"
    model = language.train([english] * 40 + [german] * 40, ["en"] * 40 + ["de"] * 40)
    df = spark.createDataFrame([(1, english), (2, "ξψω"), (3, german)], "doc_id long, text string")
    assert {r.doc_id: r.accepted for r in language.predict(df, model).collect()} == {1: True, 2: False, 3: True}


def test_language_sample_counts_whole_texts(spark):
    df = spark.createDataFrame([(1, "a" * 5000 + "b" * 5000, "en"), (2, None, "en"), (3, "x", None)], "doc_id long, text string, lang string")
    assert [sum(r.n) for r in language.sample_counts(df).collect()] == [10_000 + 9_999 + 9_998]
