import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tabml.llm import bpe, decontamination, html_extraction, token_counts, toxicity

ODD = ["", " ", None, "It's <|endoftext|>x 12 ½ ǅ İstanbul ß ﬁ é a​b 漢字 🎉", "they'll\x1cdon't\x85", "a" * 300 + "b" * 900 + "abc" * 99,
       "ΑΣ ΣΑΣ", "  two  spaces \n\n and\ttabs "]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizers_library(docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    table = docs(list(enumerate(ODD)))
    for row in bpe.encode_texts(table, path, "text", "ids", "decoded").collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_librarys_unigram_model():
    pieces = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -2.0), ("aba", -3.0)]
    low = min(s for _, s in pieces)
    spare = [("<unk>", low), *pieces, *[(f"<0x{b:02X}>", low) for b in range(256)]]
    library = Tokenizer(models.Unigram(spare, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    counter = token_counts.Counter(pieces)
    for text in ["abab ba aabba", "ab" * 40, "é🎉 a", *ODD]:
        assert counter.text(text) == len(library.encode(text or "", add_special_tokens=False).ids), text


def test_pieces_of_several_spaces_are_counted():
    pieces = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("▁a", -2.5), ("▁▁", -2.5), ("▁▁▁▁", -3.0), ("▁▁b", -3.0)]
    for more in [], [("a▁b", -1.5)]:
        low = min(s for _, s in pieces)
        library = Tokenizer(models.Unigram([("<unk>", low), *pieces, *more], unk_id=0))
        library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
        counter = token_counts.Counter(pieces + more)
        for text in ["a  b", "a b a", "  a", "a   ", "   ", *[" " * k + "a" + " " * n + "b " for k in range(4) for n in range(20)]]:
            assert counter.text(text) == len(library.encode(text).ids), (text, more)
    counter = token_counts.Counter(token_counts.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    assert counter.text("a" + " " * 16 + "b") == 3


def plain_hits(text, items, window):
    words = [w.decode() for w in decontamination.split_words(text.encode())] if text else []
    hit, found = set(), set()
    for item, body in items:
        own = [w.decode() for w in decontamination.split_words((body or "").encode())]
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_passages_match_brute_force(spark, docs):
    long = " ".join(f"w{k % 17}x{k % 5}" for k in range(60))
    items = [(10, long), (9, "Short, ITEM"), (8, None), (7, "..."), (10, long), (6, "absent words only here")]
    texts = [None, "", "a short item; short item", f"start {long[30:200]} end", long.upper(), "w1 " * 30, "short", "item short " * 500]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(docs(list(enumerate(texts))), benchmark).collect()
    want = {i: plain_hits(t, items, 13) for i, t in enumerate(texts)}
    assert {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want


def test_proximity_finds_a_passage_with_a_word_put_in(spark, docs):
    words = [f"word{k}" for k in range(13)]
    changed = " ".join([*words[:6], "new", *words[6:]])
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    row = decontamination.contamination(docs([(1, changed)]), benchmark).first()
    assert (row["n_hit"], row["items"], row["near_items"]) == (0, [], ["1"])


def test_near_match_at_the_start_belongs_to_its_own_document(spark):
    first, second, *rest = words = [f"word{k}" for k in range(13)]
    swapped, others = " ".join([second, first, *rest]), " ".join([first, *rest] * 3)
    texts = [swapped, others, swapped, "the end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    got = {r["id"]: (r["n_hit"], r["near_items"]) for r in decontamination.contamination(table, benchmark).collect()}
    assert got == {0: (0, ["1"]), 1: (0, []), 2: (0, ["1"]), 3: (0, [])}


def test_toxicity_on_held_out_rows(spark, docs):
    toxic = [(k, f"some words {k} here. what a zorg{'abcde'[k % 5]} you are", "x") for k in range(60)]
    clean = [(100 + k, f"some words {k} here. what a fine day you had", "x") for k in range(60)]
    table = docs([*toxic, *clean, (None, "zorgx"), (500, None)])
    labels = spark.createDataFrame([(k, int(k < 100)) for k in [*range(40), *range(100, 140)]], "doc_id long, toxic int")
    grammar = toxicity.fit(table, labels)
    rows = table.select("doc_id", toxicity.toxicity(grammar).alias("score")).where("doc_id is not null").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 100) and 0 <= r["score"] <= 1 for r in rows)
    nothing = toxicity.fit(table, labels.where("false"))
    assert nothing.score("you idiot") >= 0.5 > nothing.score("a fine day")


def test_grammar_tells_clauses_apart():
    grammar = toxicity.Grammar()
    kinds = {t: list(grammar.clauses(t)) for t in ["you are an idiot", "he is not an idiot", "i will kill you", "you are not late. idiot!"]}
    assert kinds["you are an idiot"] == [("insult", "target")]
    assert kinds["he is not an idiot"] == [("insult", "target", "denied")]
    assert kinds["i will kill you"] == [("threat", "target")]
    assert kinds["you are not late. idiot!"] == [("insult",)]
    assert grammar.score("he is not an idiot") < 0.55 < grammar.score("you are an idiot")


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><{tag}><h1>Head &amp; line</h1><p>First   part<br>goes on.<p>Second part.
<div class=comments><p>Nice one!</p></div></{tag}><form>Mail <input></form><footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_of_a_page(spark, tag):
    pages = spark.createDataFrame([(PAGE.replace("{tag}", "article").replace("2020", str(k)),) for k in range(20)], "html string")
    field = html_extraction.learn_from_markup(pages)
    odd = spark.createDataFrame([(PAGE.replace("{tag}", tag),), (None,), ("",), ("<p",)], "html string")
    texts = [r["text"] for r in odd.select(html_extraction.main_text(field).alias("text")).collect()]
    assert texts[0] == "Head & line\n\nFirst part goes on.\n\nSecond part." and texts[1:3] == ["", ""]


@pytest.mark.parametrize("start", ["<body>", "<body><div>", "<div>", "", "<noscript><link href=x><body>"])
def test_a_head_without_closing_tag_ends_where_the_body_begins(start):
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><noscript><img src=x>Off</noscript>\n"
    found = html_extraction.blocks(f"{head}{start}First.<p>Second.</p></body></html>")
    assert [text for text, _, _ in found] == ["First.", "Second."]
    assert not any("head" in above for _, above, _ in found)


def test_viterbi_equals_all_paths():
    from itertools import product

    field = html_extraction.expectations()
    page = [html_extraction.features(t, frozenset(a), 0.1) for t, a in [("Ab.", ["p"]), ("x", ["article"]), ("y" * 300, []), ("z", ["nav"])]]

    def total(path):
        gain = sum(sum(field.weights.get(k, 0) * v for k, v in b.items()) for b, y in zip(page, path) if y)
        return gain + sum(field.steps[a, b] for a, b in zip(path, path[1:]))

    assert field.labels(page) == [bool(y) for y in max(product((0, 1), repeat=4), key=total)]


def test_empty_documents_table(spark, docs):
    empty = docs([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs([(1, "a")], "one"), benchmark).first()["n_hit"] == 0
    assert empty.select(F.col("text")).count() == 0


@pytest.mark.parametrize("body, article", [
    ("has-sidebar", "post"), ("single-post comments-open", ""), ("", "post share"), ("no-comments menu", "story related"),
])
def test_class_names_of_the_whole_page_hide_nothing(body, article):
    page = PAGE.replace("{tag}", "article").replace("<body>", f'<body class="{body}">').replace("<article>", f'<article class="{article}">')
    found = html_extraction.blocks(page)
    field = html_extraction.expectations()
    kept = [text for (text, *_), keep in zip(found, field.labels([html_extraction.features(*b) for b in found])) if keep]
    assert kept == ["Head & line", "First part goes on.", "Second part."]


def test_a_comment_in_its_own_article_is_a_comment():
    (text, above, _), = html_extraction.blocks('<article class="comment">Nice one, thanks!</article>')
    assert not html_extraction.marked_main(above)
