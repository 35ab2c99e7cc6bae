"""Corpus operators against brute-force versions, on texts made up here."""

import itertools
import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import quality
from tickwise.llm.components import components
from tickwise.llm.decontamination import WORDS_PER_ERROR, benchmark_matches, best_match
from tickwise.llm.fingerprints import lexicon, likeness, with_fingerprint
from tickwise.llm.language_model import BACKOFF, backoff_scores
from tickwise.llm.line_runs import without_repeated_runs
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.packing import END, packed
from tickwise.llm.sharding import document_records, sharded
from tickwise.llm.tool_calls import linked_calls
from tickwise.llm.wrappers import align, blocks, main_text, structure

WORD = re.compile("[^\x20\x09-\x0d]+")
VOCABULARY_FILES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
VOCABULARY = [f"w{k}" for k in range(3000)]


def made_up_text(rng, words):
    return " ".join(rng.choice(VOCABULARY) + ("\n" if rng.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, edited copies and odd rows."""
    rng = random.Random(5)
    out = [made_up_text(rng, rng.choice([1, 5, 40, 200])) for _ in range(60)]
    for k in range(40):
        words = rng.choice(out[:60]).split(" ")
        for _ in range(k % 6):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return out + [out[0], out[0].upper(), "", None, " \n ", "é Ünï x", "one <|endoftext|>two", made_up_text(rng, 40_000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = list(enumerate(texts))
    schema = "doc_id long, text string, score string, shard string, slot string, removed_lines string, component_id string"
    return spark.createDataFrame([(*r, *"abcde") for r in rows + rows[3:4] + [(None, "no id")]], schema).repartition(3)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates(documents, shingle_words=2).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            expected = (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
            assert (row.n_shingles, row.component_id, row.kept) == expected


def test_copies_that_were_each_edited_elsewhere_are_one_group(spark, monkeypatch):
    """Made-up copies that resemble the original, but not each other."""
    rng = random.Random(8)
    original = rng.sample(VOCABULARY, 200)
    copies = []
    for k in range(400):
        copy = list(original)
        for at in rng.sample(range(5, 195, 10), 3):
            copy[at + rng.randrange(5)] = f"edit{k}"
        copies.append(" ".join(copy))
    rows = [*enumerate(copies), (400, " ".join(original))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (1000, 150):
        monkeypatch.setattr("tickwise.llm.near_duplicates.BLOCK", block)
        assert {r.component_id for r in near_duplicates(table).collect()} == {0}


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 501), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links, "a", "b").collect()}
    assert found == {**{k: 0 for k in range(1, 200)}, 501: 500}


def test_best_match_is_the_edit_distance():
    rng = random.Random(2)
    for _ in range(200):
        pattern, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (9, 20))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
            row = new
        masks = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in set(pattern)}
        distance, end = best_match(masks, len(pattern), text)
        assert distance == min(row) and row[end] == distance


def test_benchmark_items_within_the_budget(spark):
    rng = random.Random(3)
    item = [rng.choice(VOCABULARY) for _ in range(32)]
    around = [made_up_text(rng, 50) for _ in range(6)]
    copies = []
    for errors in (0, 4, 12):
        copy = list(item)
        for k in range(errors):
            copy[k * 32 // max(errors, 1)] = "changed"
        copies.append(f"{around[errors % 6]} {' '.join(copy)} {around[1]}")
    documents = spark.createDataFrame(list(enumerate([*copies, "yes no", "well yes no", None, ""])), "doc_id long, text string")
    items = [(7, " ".join(item)), (8, "Yes no"), (9, None), (10, "")]
    found = benchmark_matches(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(0, 7, 0), (1, 7, 32 // WORDS_PER_ERROR), (3, 8, 0)}


def test_short_benchmark_items_within_longer_texts(spark, tmp_path):
    """Made-up questions; common phrases do not remove a document."""
    texts = ["Well: what is the tallest tree alive? A redwood.", "what is the smallest tree alive?", "so far so good it seems", "So far so good", "yes no", "yes"]
    items = [(1, "What is the tallest tree alive?"), (2, "so far so good"), (3, "yes")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance, r.end_word) for r in found} == {(0, 1, 0, 7), (2, 2, 0, 4), (3, 2, 0, 4), (5, 3, 0, 1)}
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, documents, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 2, 4}


def test_backoff_scores(spark, documents, texts, monkeypatch):
    monkeypatch.setattr("tickwise.llm.language_model.BLOCK", 500, raising=False)  # several blocks and ranges
    monkeypatch.setattr("tickwise.llm.language_model.RANGE", 3000, raising=False)
    chosen = [k for k in range(100) if k != 3]  # with copies and edited copies
    own = {k: [Counter(zip(*(words(texts[k])[i:] for i in range(n)))) for n in (1, 2, 3)] for k in chosen}
    one, two, three = (sum((own[k][n] for k in chosen), Counter()) for n in range(3))
    found = backoff_scores(documents.where("doc_id < 100 and doc_id <> 3")).collect()
    assert sorted(r.doc_id for r in found) == chosen
    for row in found:
        mine, scores, alone = words(texts[row.doc_id]), [], 0
        for k in range(1, len(mine)):
            pair, triple = tuple(mine[k - 1 : k + 1]), tuple(mine[k - 2 : k + 1]) if k > 1 else None
            others = two[pair] - own[row.doc_id][1][pair]
            score = others / one[pair[:1]] if others else BACKOFF * one[pair[1:]] / one.total()
            alone += not others
            if triple:
                others = three[triple] - own[row.doc_id][2][triple]
                score = others / two[triple[:2]] if others else BACKOFF * score
            scores.append(np.log(score))
        assert (row.pairs, row.backed_off) == (len(scores), alone)
        assert row.log_score == (pytest.approx(np.mean(scores)) if scores else None)


def test_only_answers_are_shuffled_to_the_blocks_of_texts(documents, capsys):
    backoff_scores(documents).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange hashpartitioning\(range", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(block", plan)) == 1


def test_quality_learns_held_out_labels(spark):
    rng = random.Random(4)
    good = [made_up_text(rng, 80) for _ in range(300)]
    bad = [" ".join(w + "$$" for w in made_up_text(rng, 80).split()) for _ in range(150)]
    bad += [" ".join([rng.choice(VOCABULARY)] * 80) for _ in range(150)]
    rows = [(k, t, int(k % 600 < 300)) for k, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table, table.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = quality.score(table, model).where("doc_id % 2 = 1")
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("quality")).count() <= 6
    nothing = quality.train(table, table.select("doc_id", "quality").limit(0))
    assert quality.score(table, nothing).where("score <> 0.5").isEmpty()


def test_packing_is_a_round_trip(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packed(documents, VOCABULARY_FILES).toPandas()
    for doc_id, own in pieces[pieces.doc_id != 3].dropna(subset="doc_id").groupby("doc_id"):
        ids = tokenizer.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids + [END]
        own = own.sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
        assert [zlib.crc32(i) for i in own.ids] == own.ids_crc32.tolist()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        total = own.length.sum()
        assert total <= 1024 and total & (total - 1) == 0 and set(own.sequence_length) == {total}


def test_long_runs_of_white_space_are_packed(spark):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["\n" * 3_000_000, "a" + " " * 1_000_000 + "b <|endoftext|>\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packed(table, VOCABULARY_FILES).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        found = np.frombuffer(b"".join(own.sort_values("start").ids), "<u4").tolist()
        assert found == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, END]


def test_shards_have_equal_size_and_no_gaps(documents):
    records = document_records(documents.where("length(text) < 10000 or text is null"))
    rows = sharded(records, 5).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == records.count() and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_later_copies_of_line_runs_go(spark):
    rng = random.Random(6)
    lines = [" ".join(rng.choice(VOCABULARY) for _ in range(20)) for _ in range(12)]
    a, b, c, d, *own = lines
    texts = ["\n".join(t) for t in ([a, b, c, own[0]], [own[1], a, b, c], [a, b, own[2]], [c, d], [own[3], b, c, d], [d] * 7)]
    rows = [*enumerate(texts), (9, None), (10, ""), (None, texts[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_runs(table).collect()}
    assert found[1] == (own[1], 3)  # 60 words that document 0 holds
    assert found[2] == (texts[2], 0) and found[4] == (texts[4], 0)  # 40 words are too few
    assert found[5] == ("\n".join([d] * 3), 4)  # a run's copy must not overlap it
    assert found[0] == (texts[0], 0) and found[9] == (None, 0) and found[10] == ("", 0) and found[None] == (texts[0], 0)


def test_lines_count_by_their_words(spark):
    """Made-up code with a deeply indented brace, and a passage without spaces."""
    brace = " " * 60 + "}"
    passage = "\n".join("".join(chr(0x4E00 + (7 * k + 13 * n) % 5000) for n in range(200)) for k in range(20))
    texts = [f"if a:\n{brace}\nb", f"if c:\n{brace}\nd", f"{passage}\n甲", f"乙\n\n{passage}\n \n丙"]
    table = spark.createDataFrame([(k, t, k, "x") for k, t in enumerate(texts)], "doc_id long, text string, version long, `_removed` string")
    found = without_repeated_runs(table).orderBy("doc_id").collect()
    assert [r.text for r in found] == [*texts[:3], "乙\n\n丙"] and [r.removed_lines for r in found] == [0, 0, 0, 20]
    assert [(r.version, r["_removed"]) for r in found] == [(k, "x") for k in range(4)]


def test_line_runs_equal_brute_force(spark):
    """Few distinct lines, blank ones among them, so that runs repeat and overlap."""
    rng = random.Random(11)
    lines = ["a b c", "d", "e f", "g  h\ti j", "k l", "m", "", " "]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(25))) for _ in range(25)]
    units = [re.split(r"\n(?=[^\S\n]*\S)", t) for t in texts]
    runs = []
    for d, unit in enumerate(units):
        for i, j in itertools.combinations(range(len(unit) + 1), 2):
            if unit[i].split() and sum(len(u.split()) for u in unit[i:j]) >= 8:
                runs.append((tuple(u.rstrip() for u in unit[i:j]), d, i))
    first, gone = {}, set()
    for run, d, i in runs:  # in order of document and line
        at = first.setdefault(run, (d, i))
        if at[0] != d or i >= at[1] + len(run):
            gone |= {(d, k) for k in range(i, i + len(run))}
    want = ["\n".join(u for k, u in enumerate(unit) if (d, k) not in gone) for d, unit in enumerate(units)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert gone and [r.text for r in without_repeated_runs(table, 8).orderBy("doc_id").collect()] == want


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(7)
    texts = [made_up_text(rng, 150) for _ in range(80)]
    rows = [(t, t[: len(t) * 4 // 5], texts[k - 1], t) for k, t in enumerate(texts)] + [(None, "", "x y", "")]
    table = spark.createDataFrame(rows, "text string, edited string, other string, same string")
    bitmap = lexicon(table)
    for name in ("text", "edited", "other", "same"):
        table = with_fingerprint(table, bitmap, name, f"{name}_codes")
    near = [likeness("text_codes", f"{n}_codes").alias(n) for n in ("edited", "other", "same")]
    found = table.select(*near).toPandas()
    assert (found.same == 1).all() and found.edited.mean() > 0.5 and found.other[:-1].mean() < 0.1


def test_tool_calls_are_linked_and_ordered(spark):
    call = lambda id_, arguments, name="find": (id_, name, arguments)
    messages = [
        (1, 0, None, [call("b", '{"what": "${a}", "n": 1}'), call("a", '{"what":"x"}'), call("a", "repeated")], None),
        (1, 1, "late", None, "a"),
        (1, 2, "again", None, "a"),
        (2, 0, None, [call("b", '{"what": "${c}"}'), call("c", '{"what": "${b}"}'), call("d", '{"n": "1", "z": 0}')], None),
        (2, 1, None, [call("e", "no json"), call("f", "{}", "other"), call(None, "{}"), call("g", None)], None),
    ]
    schema = "conv_id long, turn int, text string, calls array<struct<id string, name string, arguments string>>, call_id string"
    tools = [("find", [("what", "string", True), ("n", "integer", False)])]
    tools = spark.createDataFrame(tools, "name string, parameters array<struct<name string, type string, required boolean>>")
    found = {(r.conv_id, r.id): r for r in linked_calls(spark.createDataFrame(messages, schema), tools).collect()}
    assert {k: r.wave for k, r in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (2, "b"): None, (2, "c"): None, (2, "d"): 0, (2, "e"): 0, (2, "f"): 0, (2, "g"): 0
    }
    assert found[1, "b"].json == '{"arguments":{"n":1,"what":"${a}"},"id":"b","name":"find","result":null}'
    assert json.loads(found[1, "a"].json)["result"] == "late" and not found[1, "a"].faults
    assert found[2, "d"].faults == ["missing what", "type of n", "unknown z"]
    assert found[2, "e"].faults == found[2, "g"].faults == ["arguments are no JSON object"]
    assert found[2, "f"].faults == ["unknown tool"]


def test_main_text_without_an_article_element(spark):
    page = '<title>t</title><div class=menu><p>Home</div><div id="c"><h2>On {0}</h2><p>Much of {0} &amp;\n <b>more</b>.<p>End{1}</div><div class="footer">f</div>'
    pages = [(k, "http://a.example/x", page.format(k, '<div class="comments">No!</div>' * (k % 2))) for k in range(6)]
    pages += [(10, None, "<p>alone"), (11, "http://b.example", None), (12, "http://c.example", "<article><p>a<li>b</article><p>c")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{k: f"On {k}\nMuch of {k} & more.\nEnd" for k in range(6)}, 10: "alone", 11: "", 12: "a\nb"}


def test_main_text_of_hosts_with_several_templates(spark):
    """Made-up pages; each has its text, whatever the others of its host are like."""
    pages = {
        "<body><article><p>In an article.</article><div class=legal>All rights are reserved by us.</div>": "In an article.",
        "<body><div id=text><p>Long text in a plain part.</div><div class=menu>Home</div>": "Long text in a plain part.",
        "<body><div id=old><h1>Old</h1><p>Shorter.</div>": "Old\nShorter.",
        '<body class="has-sidebar no-comments"><article>Beside.</article><div class=sidebar>Links</div>': "Beside.",
        '<body class="page sidebar"><div id=b><p>Plain beside.</div>': "Plain beside.",
        '<div class="layout-sidebar"><article>Within.</article><div class=sidebar><article>Teaser</article></div></div>': "Within.",
        "<div id=c><p>More than the teaser.</div><div class=related><article>Teaser</article></div>": "More than the teaser.",
    }
    for url in (None, "http://a.example/x"):
        rows = [(k, url, html) for k, html in enumerate(pages)]
        found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert [r.text for r in sorted(found, key=lambda r: r.page_id)] == list(pages.values())


def test_main_text_of_odd_markup(spark):
    """Made-up pages: headers, tags whose names begin like those of scripts, and deep nesting."""
    words = "one two three four five six seven eight nine ten"
    deep = lambda n: "<div>" * n + f"<article><p>{words}</p><nav>menu</nav></article><div class=comments>said</div>" + "</div>" * n
    pages = {
        "header": (f"<header>My Site</header><div class='site-header'>Top</div><p>{words}</p>", words),
        "icons": (f"<article><svg-icon></svg-icon><p>a</p><svg width='1'/><svg/><p>{words}</p><title-block>b</title-block></article>", f"a\n{words}\nb"),
        "svg": (f"<article><svg><text>c</text></svg><p>{words}</p></article>", words),
        "deep": (deep(42), words),
        "deeper": (deep(3000), words),
    }
    rows = [(f"https://{k}.example/1", html, k) for k, (html, _) in pages.items()]
    # Every page of this host has the same two lines around its own text.
    rows += [(f"https://same.example/{k}", f"<div>Welcome</div><p>{w} {words}</p><h6>Call us</h6>", w) for k, w in enumerate("xyz")]
    found = main_text(spark.createDataFrame(rows, "url string, html string, `_host` string"))
    want = {k: text for k, (_, text) in pages.items()} | {w: f"{w} {words}" for w in "xyz"}
    assert {r["_host"]: r.text for r in found.collect()} == want


def test_wrappers_do_not_grow_with_the_pages():
    """Made-up pages with headings of their own ids among other elements, in any order."""
    rng = random.Random(9)

    def wrapper(pages):
        whole = None
        for k in range(pages):
            parts = [rng.choice(["<p>a</p>", "<ul><li>b</ul>", "<pre>c</pre>", f"<h2 id=on-{rng.choice(VOCABULARY)}x>d</h2>"]) for _ in range(30)]
            html = f"<article class=text>{''.join(parts)}</article><div class='{'xyz'[k % 3]}-login'>e</div>"
            own = structure(list(blocks(html, frozenset(["text"]))))
            whole = own if whole is None else align(whole, own)
        return whole.plain()

    names = lambda part: [part[0], *(n for p in part[-1] for n in names(p))]
    few, many = names(wrapper(20)), names(wrapper(200))
    assert sorted(few) == sorted(many) == ["", "article.text", "div.widget", "h2", "li", "p", "pre", "ul"]


def test_empty_tables_give_no_rows(spark, documents):
    none = documents.limit(0)
    assert near_duplicates(none).isEmpty() and backoff_scores(none).isEmpty() and packed(none, VOCABULARY_FILES).isEmpty()
    assert sharded(document_records(none), 3).isEmpty() and without_repeated_runs(none).isEmpty()
    assert with_fingerprint(none, lexicon(none)).isEmpty()
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(none, items).isEmpty() and benchmark_matches(documents, items).isEmpty()
    assert main_text(spark.createDataFrame([], "url string, html string")).isEmpty()
