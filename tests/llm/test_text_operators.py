"""The corpus operators against brute force, round trips and held-out accuracy, on made-up texts."""

from __future__ import annotations

import random
import re
import tempfile
from io import BytesIO
from zipfile import ZIP_STORED, ZipFile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from surveylens.llm import (
    archives,
    benchmark_leaks,
    language,
    main_text,
    mixing,
    near_copies,
    pseudonyms,
    quality,
    repeated_lines,
)
from surveylens.llm.word_hashes import PLAIN_WORDS, word_hashes

WORDS = [f"w{i}" for i in range(3000)]


def prose(rnd, n):
    return [WORDS[int(3000 ** rnd.random()) - 1] for _ in range(n)]


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, size string")


def test_word_hashes_depend_on_the_word_alone():
    words, begins = word_hashes(pa.array(["Ab  c\tab\n", None, "", " é x", "q" * 3_000_000, "ab"]))
    assert begins.tolist() == [0, 3, 3, 3, 5, 6, 7]
    assert words[0] == words[2] == words[6] and len(set(words.tolist())) == 5


def test_later_copies_of_runs_go(spark):
    long = "a line with more than ten words in it so that it counts"
    texts = [f"{long}\n\nb c", f"own\n{long}\n\nb c\ntail", None, "", "\n".join([long * 2] * 4), f"{long}\n\nb c", "b c"]
    got = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(docs(spark, texts), 10).collect()}
    assert got == {0: texts[0], 1: "own\ntail", 2: None, 3: "", 4: long * 2, 5: "", 6: "b c"}


def test_later_copies_of_short_lines_go(spark):
    texts = ["one\nall rights reserved", "two\nall rights reserved\nthree", "four\nall rights reserved", "all rights reserved"]
    got = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(docs(spark, texts), common_places=4).collect()}
    assert got == {0: texts[0], 1: "two\nthree", 2: "four", 3: ""}


def test_code_stays_whole(spark):
    texts = ["def f(x):\n    if x:\n        return 1", "def g(x):\n    if x:\n        return 2"]
    got = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == dict(enumerate(texts))


def brute_lines(texts, least_words, common_places):
    """Delete line by line, by trying all earlier places for the longest equal run."""
    lines, out = [t.split("\n") for t in texts], []
    places = [(t, i) for t, own in enumerate(lines) for i in range(len(own))]
    for t, own in enumerate(lines):
        reach = []
        for i in range(len(own)):
            longest = 0
            for u, j in places[:places.index((t, i))]:
                n = 0
                while i + n < len(own) and j + n < len(lines[u]) and own[i + n] == lines[u][j + n]:
                    n += 1
                longest = max(longest, n)
            reach.append(longest)
        gone, i = set(), 0
        while i < len(own):
            end = i + reach[i]
            k = i
            while k < end:
                end = max(end, k + reach[k])
                k += 1
            run = range(i, end)
            if sum(len(own[k].split()) for k in run) >= least_words:
                gone |= {*run}
            gone |= {k for k in run if len(own[k].split()) >= 3 and sum(x.count(own[k]) for x in lines) >= common_places}
            i = max(end, i + 1)
        out.append("\n".join(line for i, line in enumerate(own) if i not in gone))
    return out


def test_deleted_lines_equal_brute_force(spark):
    rnd = random.Random(12)
    some = ["a b", "c", "d e f", "g h i", "j k l m", "n", "o p"]
    texts = list(dict.fromkeys("\n".join(rnd.choice(some) if rnd.random() < 0.7 else f"own{rnd.random()}"
                                          for _ in range(rnd.randrange(1, 12))) for _ in range(40)))
    got = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(docs(spark, texts), 6, 25).collect()}
    assert got == dict(enumerate(brute_lines(texts, 6, 25)))


def test_small_stored_tables_need_no_exchange(spark):
    small = near_copies.packed(spark.range(100).groupBy((F.col("id") % 7).alias("key")).count())
    longer = repeated_lines.ranked(small.select("key", F.lit(1).alias("id"), F.lit(2).alias("text_key"), F.lit(3).alias("line")), ["id"], True)
    assert "Exchange" not in longer._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
    assert longer.count() == 7


def test_columns_may_have_any_names(spark):
    names = ["number", "text_key", "_runs", "_kept", "_doc", "run"]
    table = docs(spark, ["one two three", "one two three", None]).withColumn("source", F.lit("a"))
    for name in names:
        table = table.withColumn(name, F.lit(name))
    for out in (repeated_lines.drop_repeated_lines(table), mixing.mix(table)):
        assert all(r[name] == name for r in out.collect() for name in names)


def test_languages_are_told_apart(spark):
    rnd = random.Random(1)
    parts = {"x": ["ka", "lo", "mi"], "y": ["esh", "urt", "ing"]}
    rows = [(lang, " ".join("".join(rnd.choices(p, k=3)) for _ in range(30))) for lang, p in parts.items() for _ in range(20)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    tests = ["Kalomi lokami", "urting esh", None, "12 34!", ""]
    got = [(r["lang_pred"], r["score"]) for r in language.identify(docs(spark, tests), profiles).orderBy("doc_id").collect()]
    assert [g[0] for g in got] == ["x", "y", "und", "und", "und"]
    assert all(0 < s <= 1 for _, s in got[:2]) and all(s == 0 for _, s in got[2:])
    assert language.identify(docs(spark, ["abc"]), {}).first()["lang_pred"] == "und"


def test_archives_come_back_whole(spark):
    pages = [(1, "u v", "é" * 600), (2, None, "é" * 600), (3, "x", "é" * 600), (4, "x", None), (5, "y", "short"), (6, "y", "short")]
    written = archives.write_archives(spark.createDataFrame(pages, "record_id long, url string, html string"), tempfile.mkdtemp(prefix="run-"))
    got = {int(r["record_id"]): r for r in archives.read_archives(written).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: "3", 2: "3", 3: None, 4: None, 5: None, 6: None}
    assert all(r["payload_bytes"] == len((pages[i - 1][2] or "").encode()) for i, r in got.items())
    assert bytes(got[3]["payload"]).decode() == "é" * 600 and got[1]["payload"] is None


def test_records_go_on_in_another_package_when_one_is_full(spark):
    pages = spark.range(50, numPartitions=1).selectExpr("id AS record_id", "'u' AS url", "concat('page ', id) AS html")
    written = archives.write_archives(pages, tempfile.mkdtemp(prefix="run-"), package_bytes=1000)
    assert written.count() > 1 and written.agg({"records": "sum"}).first()[0] == 50
    assert {int(r["record_id"]): bytes(r["payload"]).decode() for r in archives.read_archives(written).collect()} == {
        i: f"page {i}" for i in range(50)}


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr("zipfile.ZIP64_LIMIT", 10)
    file = BytesIO()
    with ZipFile(file, "w", ZIP_STORED) as package:
        package.writestr("one", b"1" * 50)
        package.writestr("two", b"2" * 70)
    start, length = archives.read_directory(file)["two"]
    assert file.getvalue()[start:start + length] == b"2" * 70


def brute_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_groups_equal_brute_force(spark):
    rnd = random.Random(2)
    base, texts = prose(rnd, 100), [None, "", " ", "a b", "A b", "a b c d"]
    for _ in range(150):
        copy = list(base)
        for _ in range(rnd.randrange(7)):
            copy[rnd.randrange(100)] = f"z{rnd.randrange(99999)}"
        texts.append("one line that all of them have\n" + " ".join(copy))
    texts += ["one line that all of them have\n" + " ".join(prose(rnd, 40)) for _ in range(60)]
    got = near_copies.link_near_copies(docs(spark, texts), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(texts, 4, 85)


def test_mix_meets_targets(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join("x" * rnd.randrange(1, 40)), rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert sum(r["target"] for r in got) == pytest.approx(1.5 * sum(r["size"] for r in got))
    for r in got:
        assert r["target"] <= 2 * r["size"] and abs(r["taken"] - r["target"]) <= 40


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    # Made-up personal data: the card number passes its check, the second one does not.
    text = "a.b7@mail.example 10.0.200.7 4111 1111 1111 1111, 4111111111111112 +1 (212) 555-0147 1984-02-29 2021-02-31"
    table = docs(spark, [text, None, "", "no number 12"])
    changed = pseudonyms.pseudonymise(table, "key")
    new = changed.orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in new] == [5, 0, 0, 0] and new[1]["text"] is None
    assert re.sub("[a-z]", "a", re.sub(r"\d+", "9", new[0]["text"])) == re.sub("[a-z]", "a", re.sub(r"\d+", "9", text))
    assert "4111111111111112" in new[0]["text"] and "1984-02-29" not in new[0]["text"]
    assert [r["text"] for r in pseudonyms.pseudonymise(changed, "key", undo=True).orderBy("doc_id").collect()] == [text, None, "", "no number 12"]


def test_spellings_of_a_value_stay_linked(spark):
    # Made-up personal data; the account numbers are the usual examples in manuals.
    same = [["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"], ["(212) 555-0147", "212-555-0147", "+1 212 555 0147"],
            ["1984-02-29", "29.02.1984", "02/29/1984"], ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
            ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"], ["078-05-1120"], ["667-01-0001"], ["899-99-9999"]]
    texts = [f"id {value}, x" for values in same for value in values]
    others = ["DE88 3704 0044 0532 0130 00", "666-05-1120", "078-00-1120", "31.02.2021", "13/31/2021"]
    changed = pseudonyms.pseudonymise(docs(spark, texts + others), "key")
    new = [r["text"] for r in changed.orderBy("doc_id").collect()]
    assert new[len(texts):] == others and not set(new[:len(texts)]) & set(texts)
    bare, i = lambda t: re.sub("[^A-Z0-9]", "", t), 0
    for values in same:
        group, i = new[i:i + len(values)], i + len(values)
        if values[0] == "1984-02-29":
            y, m, d = group[0][3:13].split("-")
            assert group[1:] == [f"id {d}.{m}.{y}, x", f"id {m}/{d}/{y}, x"]
        else:
            assert len({bare(t)[-10:] for t in group}) == 1
        assert all(re.sub("[A-Z0-9]", "", a) == re.sub("[A-Z0-9]", "", f"id {b}, x") for a, b in zip(group, values, strict=True))
    back = pseudonyms.pseudonymise(changed, "key", undo=True).orderBy("doc_id").collect()
    assert [r["text"] for r in back] == texts + others


def test_any_area_code_counts_in_a_written_phone_number(spark):
    # Made-up phone numbers.
    texts = ["call +1 (152) 555-8590.", "call (052) 555-8590.", "call +1 152-555-8590.", "sum 152-555-8590."]
    changed = pseudonyms.pseudonymise(docs(spark, texts), "key")
    assert [r["n_replaced"] for r in changed.orderBy("doc_id").collect()] == [1, 1, 1, 0]
    assert [r["text"] for r in pseudonyms.pseudonymise(changed, "key", undo=True).orderBy("doc_id").collect()] == texts


def test_edited_benchmark_items_are_found():
    rnd = random.Random(6)
    items = [prose(rnd, rnd.randrange(16, 60)) for _ in range(100)]
    search, hits = benchmark_leaks.Items(list(range(100)), [" ".join(i) for i in items]), 0
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(len(item) // 5):
            at = rnd.randrange(len(copy))
            copy[at:at + rnd.randrange(2)] = [rnd.choice(WORDS)]
        texts = pa.array([None, " ".join(prose(rnd, 100) + copy + prose(rnd, 50))])
        found = {(t, n) for t, n, *_ in search.leaks(*word_hashes(texts, PLAIN_WORDS))}
        hits += (1, i) in found
        assert not found - {(1, i)}
    assert hits >= 90


def test_short_benchmark_items_are_found(spark):
    rnd = random.Random(13)
    items = ["What is the capital of France?", "Yes, sir", None, "?!", "what is THE capital of France"]
    texts = ["x y what is the capital of france z", "the capital of France is what", "yes", "sir yes sir", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"], r["similarity"]) for r in found} == {
        (0, 0, 2, 6, 1.0), (0, 4, 2, 6, 1.0), (3, 1, 1, 2, 1.0)}
    for n in range(8, 16):
        items, hits = [prose(rnd, n) for _ in range(60)], 0
        search = benchmark_leaks.Items(list(range(60)), [" ".join(i) for i in items])
        for i, item in enumerate(items):
            copy = list(item)
            for _ in range(n // 5):
                copy[rnd.randrange(n)] = rnd.choice(WORDS)
            text = pa.array([" ".join(prose(rnd, 50) + copy + prose(rnd, 50))])
            hits += (0, i) in {(t, k) for t, k, *_ in search.leaks(*word_hashes(text, PLAIN_WORDS))}
        assert hits >= 54


def test_null_character_is_part_of_a_word():
    words, begins = word_hashes(pa.array(["a\0b", "a b", "\0"]))
    assert begins.tolist() == [0, 1, 3, 4]


def test_best_match_is_the_edit_distance():
    rnd = np.random.default_rng(7)
    for _ in range(30):
        a, b = rnd.integers(0, 4, 6).astype(np.uint64), rnd.integers(0, 4, 9).astype(np.uint64)
        cost = [0] * 10
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(cost[j - 1] + (x != y), cost[j] + 1, row[j - 1] + 1))
            cost = row
        assert benchmark_leaks.best_match(a, b)[0] == min(cost)


def test_main_text_is_the_article():
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
            "<div class='cookie-notice'>We use cookies &amp; more of them than you would like us to use here.</div>"
            "<div id=wrap><h1>The  title</h1><p>First &eacute; paragraph<br>with <b>bold</b> words in it, and more.<p>Short."
            "<script>var x='</p>'</script><p>" + "Long text of the article. " * 9 + "</div>"
            "<section class=comments><p>" + "A reader writes something long here. " * 5 + "</p></section><footer>(c)</footer>")
    assert main_text.main_text(page) == ("The title\nFirst é paragraph with bold words in it, and more.\nShort.\n"
                                         + ("Long text of the article. " * 9).strip())
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


def test_headline_outside_of_the_text_is_kept():
    long = "Long text of the story. " * 9
    page = (f"<body><nav>Menu</nav><div id=content><h1>Title</h1><p>Lead</p><div class=text><p>{long}</p><p>{long}</p></div></div></body>")
    assert main_text.main_text(page) == "\n".join(["Title", "Lead", long.strip(), long.strip()])


STORY = "<p>" + "Long text of the story goes on and on. " * 6 + "</p>"
MENU = "".join(f"<li><a href=/{i}>Item {i}</a></li>" for i in range(8))


@pytest.mark.parametrize(("page", "lines"), [
    (f"<html><head><title>t</title><body><h1>Title</h1>{STORY}", ["Title", STORY]),
    (f"<body><form><input><nav>Menu</nav><h1>Title</h1>{STORY}{STORY}</form>", ["Title", STORY, STORY]),
    (f"<article>{STORY}<form><p>Get our letter</p><label>Mail</label><input></form><p>End.</article>", [STORY, "End."]),
    (f"<div>{STORY}<section id=related-work><h2>Work</h2>{STORY}</section><h2 id=social-policy>Policy</h2><p>End.</div>",
     [STORY, "Work", STORY, "Policy", "End."]),
    (f"<div class=a><ul>{MENU}</ul></div><div class=b><h1>Title</h1>{STORY}<p>Short.</p>{STORY}</div><div class=c>(c) We</div>",
     ["Title", STORY, "Short.", STORY]),
    (f"<article>{STORY}</article><div class='comments-area'>{STORY * 5}</div>", [STORY]),
])
def test_whole_article_of_any_page(page, lines):
    assert main_text.main_text(page).split("\n") == [re.sub("</?p>", "", line).strip() for line in lines]


def test_text_to_tag_ratio_chooses_the_text(monkeypatch):
    page = f"<div class=a><ul>{MENU}</ul></div><div class=b>{STORY}{STORY}</div>"
    found = main_text.main_text(page)
    monkeypatch.setattr(main_text, "dense_text", lambda blocks, sigma: np.ones(len(blocks)))
    assert "Item" not in found and "Item 7" in main_text.main_text(page)


def test_rules_learn_what_is_bad(spark):
    rnd = random.Random(8)
    texts = [" ".join(w + ("$$$" if i % 4 == 0 else "") for w in prose(rnd, 60)) for i in range(400)]
    texts += [None, "", "too short", " ".join(["same five words each time"] * 9)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 2)] + [(1, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.filter_quality(docs(spark, texts), labels).collect()}
    assert [got[i]["kept"] for i in range(400)] == [i % 4 != 0 for i in range(400)]
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in range(400, 404))
    assert got[403]["n_repeat_words"] == 45 and got[400]["n_words"] == 0
