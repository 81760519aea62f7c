"""The corpus operators on input that is odd, hostile or very long.

All texts, pages, names, addresses and numbers here are made up for the tests.
"""

import itertools
import random
import re
import time

import pytest

import corpus_pipeline
from dealgrid.llm import licenses, packing, page_text, quality_rules, quality_vote, surrogates, warc

IDS = [None, 2**60 + 1, 2**53 + 1, 7, 7]
TABLE = "doc_id long, text string, lang string, source string, n_chars long, id int, host string, rows int"


def _ids(rows):
    return sorted((r[0] for r in rows), key=str)


@pytest.mark.parametrize("name", ["vote", "packing", "pages", "licences", "rules"])
def test_ids_come_back_unchanged_beside_a_missing_one(spark, name):
    docs = spark.createDataFrame([(i, f"some text {i}", "u") for i in IDS], "doc_id long, text string, url string").coalesce(1)
    if name == "vote":
        labels = spark.createDataFrame([(7, 1), (2**53 + 1, 0), (None, 1)], "doc_id long, quality int")
        got = quality_vote.score_documents(docs, quality_vote.learn(docs, labels))
    else:
        got = {
            "packing": lambda: packing.pack_documents(docs),
            "pages": lambda: page_text.extract_text(docs, "doc_id", "url", "text"),
            "licences": lambda: licenses.scan_documents(docs),
            "rules": lambda: quality_rules.score_documents(docs),
        }[name]()
    assert got.schema["doc_id"].dataType.simpleString() == "bigint"
    assert _ids(got.select("doc_id").collect()) == sorted(IDS, key=str)


def test_empty_tables_and_clashing_columns_give_defined_results(spark):
    none = spark.createDataFrame([], TABLE)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    odd = spark.createDataFrame([(1, None, None, None, None, 9, "h", 5), (2, "", "en", "a", 0, 9, "h", 5)], TABLE)
    voters = quality_vote.learn(odd, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    for docs, n in ((none, 0), (odd, 2)):
        assert quality_vote.score_documents(docs, quality_vote.learn(docs, labels)).count() == n
        assert {r.score for r in quality_vote.score_documents(docs, voters).collect()} <= {0.5}
        assert packing.pack_documents(docs).count() == n
        assert page_text.extract_text(docs, "doc_id", "source", "text").count() == n
        assert licenses.scan_documents(docs).count() == n


@pytest.fixture(scope="module")
def replaced(spark):
    def replace(*texts):
        docs = spark.createDataFrame(enumerate(texts), "doc_id int, text string")
        return [r.text for r in surrogates.replace_entities(docs, "key").orderBy("doc_id").collect()]

    return replace


def test_surrogates_of_very_long_texts_without_spaces(replaced):
    start = time.monotonic()
    mail, chinese, joined, letters = replaced("x@" + "a." * 100_000 + "a", "汉" * 1_000_000, "汉" * 300 + "a.b@mail.example" + "字" * 300, "é" * 1_000_000 + "@")
    assert re.fullmatch("[a-z]+@mail.example.com", mail)
    assert chinese == "汉" * 1_000_000 and letters == "é" * 1_000_000 + "@"
    assert "a.b@" not in joined
    assert time.monotonic() - start < 60


def test_surrogates_stay_distinct_over_thousands_of_entities(replaced):
    pick = random.Random(11)
    numbers = {f"+1 ({pick.randint(200, 999)}) {pick.randint(200, 999)}-{pick.randint(0, 9999):04}" for _ in range(3_000)}
    mails = {f"user{i}@mail{i % 7}.example" for i in range(3_000)}
    hosts = {f"10.{i % 250}.{i // 250}.{i % 13}" for i in range(3_000)}
    for kind in (numbers, mails, hosts):
        old = sorted(kind)
        new = "".join(replaced(" ; ".join(old), None, "")[0]).split(" ; ")
        assert len(new) == len(old) == len(set(new)) and sum(a == b for a, b in zip(old, new)) < 5


def _texts(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r.text for r in page_text.extract_text(table).collect()}


def test_equal_pages_and_short_paragraphs_keep_their_text(spark):
    story = "<div>Menu</div><div>A story in a plain block.</div>"
    pages = [(i, f"http://a.example/{i}", story) for i in range(5)] + [(9, "http://a.example/9", "<div>Menu</div><div>Another.</div>")]
    assert _texts(spark, pages[:5]) == dict.fromkeys(range(5), "Menu\n\nA story in a plain block.")
    assert _texts(spark, pages) == {**dict.fromkeys(range(5), "Menu\n\nA story in a plain block."), 9: "Another."}
    thanks = [(i, f"http://b.example/{i}", f"<main><p>Story {i}</p><p>Thank you.</p></main>") for i in range(3)]
    assert _texts(spark, thanks) == {i: f"Story {i}\n\nThank you." for i in range(3)}


@pytest.mark.parametrize("page, expected", [
    ('<table><tr><td class="sidebar">Links<td>Story</table>', ["Story"]),
    ('<table><tr class="ad"><td>Buy<tr><td>Story</table>', ["Story"]),
    ('<div><p class="ad">Buy<p>Story<ul><li class="share">Share<li>Item</ul></div>', ["Story", "Item"]),
    ('<span class="ad"><span>Buy</span> now</span> Story', ["Story"]),
    ('<article><section id="related-work">Work</section><p class="search-history">History</p><div class="share-buttons">Share</div></article>', ["Work", "History"]),
    ('<aside><div>Links</div></aside>Story <b>bold</b><a', ["Story bold"]),
])
def test_markup_is_read_as_browsers_do(page, expected):
    assert [line.text for line in page_text.lines(page)] == expected


def test_broken_markup_is_read_in_linear_time():
    start = time.monotonic()
    for page in ("<a " * 200_000, "<!" * 200_000, "<div>" * 20_000 + "</b></i></x>" * 20_000, "<ul><li>" * 20_000):
        page_text.lines(page)
    assert time.monotonic() - start < 20


def test_shared_lines_are_as_many_as_brute_force_finds():
    pick = random.Random(13)
    for _ in range(300):
        ours, theirs = ([pick.choice("abcd") for _ in range(pick.randint(0, 7))] for _ in range(2))
        subsequences = {tuple(c) for n in range(len(theirs) + 1) for c in itertools.combinations(theirs, n)}
        longest = max(n for n in range(len(ours) + 1) for c in itertools.combinations(ours, n) if c in subsequences)
        shared = page_text.shared_lines(ours, theirs)
        assert len(shared) == longest and tuple(ours[i] for i in sorted(shared)) in subsequences


def test_each_licence_text_has_its_own_label_only():
    index = licenses.Index(licenses.templates())
    for label, name, _ in licenses.WHOLE_TEXTS:
        row = licenses.scan((licenses.TEXT_DIR / f"{name}.txt").read_text(encoding="utf-8"), index)
        named = set(filter(None, row[4].split(",")))  # phrases count wherever they stand
        assert set(row[5].split(",")) == named | {label}, name
        assert row[6] > 0.99


def test_many_copies_of_licences_in_one_text_are_scanned_in_seconds():
    index = licenses.Index(licenses.templates())
    text = lambda name: (licenses.TEXT_DIR / f"{name}.txt").read_text(encoding="utf-8")
    start = time.monotonic()
    assert licenses.scan(text("GPL-3") * 100, index)[5] == "gpl"
    assert licenses.scan((text("MIT") + "Component\n" + text("ISC")) * 300, index)[5] == "isc,mit"
    assert time.monotonic() - start < 30


def test_phrases_are_counted_as_a_plain_search_does():
    pick = random.Random(17)
    words = "mit license apache general public gnu x".split()
    for _ in range(200):
        text = [pick.choice(words) for _ in range(40)]
        at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(40) if text[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in at]
        expected = (40, len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at})))
        assert licenses.scan(" ".join(text).title() + "!")[:5] == expected


RUSSIAN = "Вчера утром над рекой стоял густой туман, рыбаки долго ждали лодку у старого причала, потом солнце поднялось выше, ветер разогнал облака, дети побежали купаться, собаки лаяли громко, бабушка испекла пироги, соседи пришли пить чай, вечером все пели песни."
POLISH = "Wczoraj rano nad rzeką unosiła się gęsta mgła, rybacy długo czekali przy starym moście, potem słońce wzeszło wyżej, wiatr rozgonił chmury, dzieci pobiegły pływać, psy szczekały głośno, babcia upiekła ciasto, sąsiedzi przyszli wypić herbatę, wieczorem wszyscy śpiewali piosenki."


def test_stop_words_are_judged_in_known_languages_only(spark):
    keywords = " ".join(f"keyword{i}" for i in range(40))
    rows = [(1, RUSSIAN, "ru"), (2, POLISH, "pl"), (3, RUSSIAN, None), (4, keywords, "en"), (5, "Too short", "ru"), (6, "!!! " * 40 + RUSSIAN, "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {1, 2, 3}
    assert {r.doc_id for r in quality_rules.score_documents(docs.drop("lang")).where("kept").collect()} == {1, 2, 3, 4}


def test_rule_verdicts_match_a_plain_reading_of_the_table(spark):
    pick = random.Random(19)
    tokens = ["the", "of", "and", "word", "longer", "#tag", "$5", "a|b", "<x>", "!", "wait...", "\n", "\n", "Zeile"]
    rows = [(i, " ".join(pick.choice(tokens) for _ in range(pick.randint(0, 60))), "en") for i in range(300)]
    for row in quality_rules.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect():
        text = rows[row.doc_id][1]
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [line for line in text.split("\n") if line.split()]
        share = lambda part, whole: part / whole if whole else 0.0
        failed = len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words)
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text)) and row.base_failed == failed
        inside = (
            1.5 <= share(sum(map(len, words)), len(words)) <= 20
            and share(row.n_symbols, len(words)) <= 0.3
            and share(text.count("!"), len(words)) <= 0.3
            and (len(words) < 25 or share(sum(w in quality_rules.STOP_WORDS for w in words), len(words)) >= 0.03)
            and share(len(lines) - len(set(lines)), len(lines)) <= 0.4
            and share(sum(line.endswith("...") for line in lines), len(lines)) <= 0.5
        )
        assert row.kept == (inside and not failed), text


def test_archives_keep_pages_without_an_id_and_repeated_ones(spark, tmp_path):
    pages = [(None, "u", "no id"), (5, "u", "same"), (5, "u", "same"), (6, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(table, f"file://{tmp_path}/a")).collect()
    assert _ids((r.page_id,) for r in rows) == [5, 5, 6, None]
    assert {r.refers_to for r in rows if r.record_type == "revisit"} <= {5}


@pytest.mark.parametrize("rows", [0, 6])
def test_pipeline_stages_take_odd_rows_and_empty_tables(spark, rows):
    odd = [
        (1, None, None, None, None, 1, "h", 1), (None, RUSSIAN, "ru", "a", 1, 1, "h", 1), (2, RUSSIAN, "ru", None, 2, 2, "h", 2),
        (2, RUSSIAN, "ru", None, 2, 2, "h", 2), (3, POLISH, "pl", "a", 3, 3, "h", 3), (4, "", "en", "a", 0, 4, "h", 4),
    ][:rows]
    docs = spark.createDataFrame(odd, TABLE)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == [c.split()[0] for c in TABLE.split(", ")], name
    texts = {r.text for r in docs.collect()}
    assert texts <= {RUSSIAN, POLISH} and (rows == 0 or POLISH in texts)
    assert corpus_pipeline.packing(spark, docs, "").where("piece = 0").count() == docs.count()
