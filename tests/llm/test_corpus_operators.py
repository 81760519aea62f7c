"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, pages and personal data here are made up for the tests.
"""

import collections
import hashlib
import io
import os
import random
import re
import string
import zlib
from functools import partial

import pytest
from conftest import data_dir

from dealgrid.llm import common, exact_dedup, jobs, licenses, mixing, near_dedup, packing, page_text, quality_rules, quality_vote
from dealgrid.llm import surrogates, warc
from dealgrid.llm.components import components

# Ids, texts and sources with nulls, empty and long texts, copies, and columns named like the operators' own.
ODD = [
    (1, None, "a", 1), (2, "", None, 2), (3, " \n\t ", "a", 3), (4, "One two", "b", 4), (5, "one TWO", "b", 5),
    (6, "word " * 30_000, "a", 6), (7, "Ä ä ß <|endoftext|> \x1c x", "c", 7), (8, "one two", None, 8), (8, "one two", None, 8),
    (None, "one two", "a", 9), (10, "the quick brown fox jumps over the lazy dog and runs to the river", "c", 10),
]
SCHEMA = "doc_id long, text string, source string, size int"
OPERATORS = {
    "rules": quality_rules.score_documents,
    "exact": exact_dedup.group_copies,
    "near": near_dedup.group_similar,
    "licences": licenses.scan_documents,
    "mix": lambda docs: mixing.Mix(docs).documents,
    "surrogates": lambda docs: surrogates.replace_entities(docs, "key"),
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text", "source")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables_keep_their_row_count(spark, odd, name):
    assert OPERATORS[name](odd).count() == len(ODD)
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_rule_measures_match_a_plain_count(odd, documents):
    for docs in (odd.where("doc_id is not null").distinct(), documents):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for row in quality_rules.score_documents(docs).collect():
            words = _words(texts[row.doc_id])
            windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
            often = collections.Counter(windows)
            repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
            lines = [line for line in texts[row.doc_id].split("\n") if _words(line)]
            assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
                len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_exact_copies_match_a_plain_grouping(odd, documents):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for docs in (odd.where("doc_id is not null").distinct(), documents):
        groups = collections.defaultdict(list)
        for r in docs.collect():
            groups[(r.text or "").translate(lower)].append(r.doc_id)
        expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
        assert {tuple(r) for r in exact_dedup.group_copies(docs).collect()} == expected


def test_dropping_copies_keeps_columns_and_one_row_each(odd):
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    # Document 8 stands for all spellings of its text, once; the row without an id stays.
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [10, 2, 3, 6, 7, 8, None]


def _brute_groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block_documents", [near_dedup.BLOCK_DOCUMENTS, 7])
def test_near_duplicates_match_brute_force(spark, documents, monkeypatch, block_documents):
    """Made-up variants of one text form a large group, compared whole and in small blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block_documents)
    pick = random.Random(3)
    base = [pick.choice("abcdefgh") * pick.randint(1, 9) for _ in range(80)]
    variants = []
    for i in range(60):
        words = list(base)
        for _ in range(pick.randint(0, 6)):
            words[pick.randrange(80)] = f"x{pick.randrange(1000)}"
        variants.append((100_000 + i, " ".join(words)))
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(variants, "doc_id long, text string"))
    expected = _brute_groups({r.doc_id: r.text for r in docs.collect()}, 3, 85)
    got = near_dedup.group_similar(docs, near_dedup.Similarity(3, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(500)] + [(1000, 1001), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 501)}, 1001: 1000}


def test_size_estimates_do_not_grow_with_the_passes_over_a_chain(spark, capsys):
    components(spark.createDataFrame([(i, i + 1) for i in range(500)], "a long, b long")).explain("cost")
    sizes = re.findall(r"sizeInBytes=(\S+ \w+)", capsys.readouterr().out)
    assert sizes and all(re.fullmatch(r"[\d.]+ (B|KiB)", size) for size in sizes)


def test_mix_meets_targets_and_reruns_agree(documents):
    rows = mixing.Mix(documents).documents.collect()
    again = {r.id: r.copies for r in mixing.Mix(documents.repartition(5)).documents.collect()}
    assert {r.id: r.copies for r in rows} == again and set(again.values()) <= {0, 1, 2}
    by_source = collections.defaultdict(lambda: [0, 0, 0.0])
    source = {r.doc_id: r.source for r in documents.collect()}
    for r in rows:
        sums = by_source[source[r.id]]
        sums[0] += r.size
        sums[1] += r.copies * r.size
        sums[2] = r.target
    weights, budget, targets = {}, 1.5 * sum(size for size, _, _ in by_source.values()), {}
    for i, name in enumerate(sorted(by_source)):
        weights[name] = (5, 2, 1)[i % 3]
    free = dict(weights)
    while True:  # share by weight; whoever exceeds its cap takes the cap and leaves
        level = (budget - sum(targets.values())) / sum(free.values())
        over = [name for name in free if free[name] * level > 2 * by_source[name][0]]
        if not over:
            break
        for name in over:
            targets[name] = 2 * by_source[name][0]
            del free[name]
    targets |= {name: weight * level for name, weight in free.items()}
    for name, (_, taken, target) in by_source.items():
        assert target == pytest.approx(targets[name])
        assert taken == pytest.approx(target, rel=0.1, abs=20)


def test_packing_is_exact_and_tight(odd, documents):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for docs in (odd.where("doc_id is not null").distinct(), documents):
        ids = {r.doc_id: plain.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
        pieces = packing.pack_documents(docs).collect()
        sequences, documents_seen = collections.defaultdict(list), collections.defaultdict(list)
        for p in pieces:
            part = ids[p.doc_id][p.start : p.start + p.length]
            assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
            sequences[p.sequence_id].append((p.offset, p.length))
            documents_seen[p.doc_id].append((p.piece, p.start, p.length))
        for spans in sequences.values():
            spans.sort()
            assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
            assert sum(n for _, n in spans) <= 1024
        for i, spans in documents_seen.items():
            assert sum(n for *_, n in spans) == len(ids[i]) and all(n == 1024 for k, _, n in spans if k)
        least = -(-sum(map(len, ids.values())) // 1024)
        assert len(sequences) <= least * 1.03 + 2


def test_minimum_slack_finds_perfect_fits():
    assert sorted(packing.fullest(collections.Counter({700: 1, 200: 1, 124: 2, 100: 3}), 1024)) == [124, 200, 700]
    runs = packing.plan({512: 10, 300: 4, 212: 4, 1024: 3})
    assert sum(r.bins for r in runs if r.offset == 0) == 3 + 7


def test_page_text_keeps_the_article_only(spark):
    shared = "<div>Welcome to our site</div>"
    pages = [
        (1, "http://a.example/x/1", f"<body><nav>Menu</nav>{shared}<p>First &amp; only<br>text <b>here</b><p>Second</p><div class='ad'>Buy</div>"),
        (2, "http://a.example/x/2", f"<body>{shared}<p>Another page</p><form>Name</form><script>x='</p>'</script></body>"),
        (3, "http://b.example/", "<article><h1>Title</h1><p>Body</p></article><div id=comments><p>Nice!</p></div><footer>(c)</footer>"),
        (4, None, None), (5, "nonsense", "<!-- <p>gone</p> -->plain"),
    ]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "First & only text here\n\nSecond", 2: "Another page", 3: "Title\n\nBody", 4: "", 5: "plain"}


def test_shared_lines_are_a_common_subsequence():
    assert page_text.shared_lines(list("abcxd"), list("abyxd")) == {0, 1, 3, 4}
    assert page_text.shared_lines(["Share", "Home", "News", "Share"], ["Home", "News", "Share"]) == {1, 2, 3}
    assert page_text.shared_lines([], ["a"]) == page_text.shared_lines(["a"], []) == set()


def test_markup_of_one_block_does_not_decide_about_others(spark):
    story, other = "The story stands in a plain block and is long enough to be one. " * 2, "Another story, told on the next page of this site. " * 2
    pages = [
        (1, "http://a.example/a/1", f"<div>Welcome</div><div>{story}</div><article><p>Read more</p></article>"),
        (2, "http://a.example/b/2", f"<div>Welcome</div><main><h1>News</h1><div>Share this</div><p>{other}</p></main>"),
        (3, "http://a.example/b/3", f"<div>Welcome</div><main><h1>News</h1><div>Share this</div><p>{other}</p><p>The end</p></main>"),
    ]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: f"{story.strip()}\n\nRead more", 2: f"News\n\n{other.strip()}", 3: f"News\n\n{other.strip()}\n\nThe end"}


def test_page_text_does_not_depend_on_the_number_of_tasks(spark):
    pages = [(i, f"http://a.example/{i:02}", f"<div>Menu</div><p>Page {i}</p><div>Notice</div>") for i in range(20)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in (1, 7, 30):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert sorted(map(tuple, page_text.extract_text(table).select("page_id", "text").collect())) == [(i, f"Page {i}") for i in range(20)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "u3", "same"), (1, "u\r\n1", "same"), (2, None, None), (4, "u4", "ä" * 3_000_000), (5, "u5", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, f"file://{tmp_path}/a")
    got = {r.page_id: (r.record_type, r.refers_to, r.html) for r in warc.read_archives(archives).collect()}
    assert got == {1: ("response", None, "same"), 3: ("revisit", 1, None), 2: ("response", None, ""), 5: ("revisit", 2, None),
                   4: ("response", None, "ä" * 3_000_000)}
    assert warc.read_archives(warc.write_archives(table.limit(0), f"file://{tmp_path}/b")).count() == 0


def test_damaged_archives_are_refused():
    whole = warc.member(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert [r.payload for r in warc.records(io.BytesIO(whole * 2))] == [b"payload"] * 2
    with pytest.raises(warc.DamagedArchive):
        list(warc.records(io.BytesIO(whole + whole[:-9])))


def test_licences_are_found_and_labelled():
    assert licenses.scan("x Released under the MIT License. MIT license")[1:6] == (2, 4, 6, "mit", "mit")
    assert licenses.scan("Licensed under CC BY-NC 4.0.")[4:6] == ("", "cc-by-nc")
    assert licenses.scan("the license of mit")[4:] == ("", "", 0.0)


def test_whole_licence_texts_get_their_own_label_even_without_their_opening(spark):
    texts = {name: (licenses.TEXT_DIR / f"{name}.txt").read_text(encoding="utf-8") for _, name, _ in licenses.WHOLE_TEXTS}
    cut = {name: "Some code. " + text[len(text) // 5 :] for name, text in texts.items()}
    quote = "Permission is hereby granted, free of charge, to any person who asks for a library card."
    rows = [*texts.items(), *((f"cut {name}", text) for name, text in cut.items()), ("quote", quote)]
    found = {r.doc_id: r.labels.split(",") for r in licenses.scan_documents(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    for label, name, _ in licenses.WHOLE_TEXTS:
        assert label in found[name] and label in found[f"cut {name}"]
    assert found["BSL-1.0"] == ["boost"] and found["OFL-1.1"] == ["ofl"] and found["quote"] == [""]


def test_licence_phrases_count_only_where_rare_words_agree_on_enough_of_the_text():
    index = licenses.Index(licenses.templates())
    phrase = "in no event shall the authors or copyright holders be liable for any claim"
    assert licenses.scan(phrase, index)[5] == ""
    assert licenses.scan((licenses.TEXT_DIR / "MIT.txt").read_text(encoding="utf-8").replace("sublicense", "sublicense, lend"), index)[5] == "mit"


def test_surrogates_keep_type_and_reference(spark):
    texts = ["call +1 (269) 555-5822 or 1 269 555 5822", "mail a.b@mail3.example.com, 29.217.126.147", "Frau Jane Roe, Mr. Jan Roe",
             "token = \"0641917ea4e9feb9cda83477b57ac2654884f485\"", "costs 12,345.67 in 2021"]
    rows = surrogates.replace_entities(spark.createDataFrame(enumerate(texts), "doc_id int, text string"), "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    digits = [re.sub(r"\D", "", x) for x in new[0].split(" or ")]
    assert digits[0] == digits[1] != "12695555822" and re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or 1 \d{3} \d{3} \d{4}", new[0])
    assert re.fullmatch(r"mail [a-z]+@mail\.example\.com, [\d.]+", new[1]) and "29.217.126.147" not in new[1]
    assert new[2].split()[1] in surrogates.FEMALE_NAMES and new[2].split()[4] in surrogates.MALE_NAMES
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[3]) and new[3] != texts[3] and new[4] == texts[4]


def test_spellings_of_one_account_or_address_share_a_surrogate(spark):
    """The account number and the addresses are made up for the test."""
    texts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "10.0.0.5", "10.0.0.05"]
    entities = spark.createDataFrame([(t,) for t in texts], "found string")
    assert not surrogates._collide(entities, "key", 0)
    rows = surrogates.replace_entities(spark.createDataFrame(enumerate(texts), "doc_id int, text string"), "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    assert new[0] == new[1] != texts[1] and new[2] == new[3] != texts[2]


def test_names_are_replaced_whole_and_wherever_they_recur(spark):
    """All names are made up or of fiction."""
    texts = {
        "Frau Müller-Schmidt kam. Müller-Schmidts Hund": "Frau A kam. As Hund",
        "Then Jean-Luc Picard spoke. Mr Jean-Luc Picard, or Picard's friend Jean-Luc": "Then B A spoke. Mr B A, or A's friend B",
        "Mr McDonald's farm, Mrs. O'Brien": "Mr A's farm, Mrs. C",
        "Frau Dr. Edda Jutta de la Roe und Frau Roe, Herr von Berg, Berg": "Frau Dr. B A und Frau A, Herr von C, C",
        "Mr J. R. R. Doe Jr, doer of Doe": "Mr B A, doer of A",
        "Г-н Иван Петров, Петров": "Г-н B A, A",
    }
    rows = surrogates.replace_entities(spark.createDataFrame(enumerate(texts), "doc_id int, text string"), "key").orderBy("doc_id").collect()
    for row, (old, form) in zip(rows, texts.items(), strict=True):
        seen, pattern = set(), ""
        for part in re.split(r"\b([ABC])(?=\b|s\b)", form):
            pattern += re.escape(part) if part not in ("A", "B", "C") else f"(?P={part})" if part in seen else rf"(?P<{part}>\w+?)"
            seen.add(part)
        found = re.fullmatch(pattern, row.text)
        assert found, (old, row.text)
        assert not set(found.groupdict().values()) & set(re.findall(r"[\w'-]+", old))


def test_repeated_ids_are_learned_from_once(spark):
    docs = spark.createDataFrame([(1, f"some text {i}") for i in range(50)] + [(2, "another text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert sorted(quality_vote.learn(docs, labels).labels) == [0, 1]


def test_votes_agree_with_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    held_out = jobs.quality_vote_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(held_out) > 500
    assert sum(r.predicted == r.quality for r in held_out) / len(held_out) > 0.97


def test_grouping_broadcasts_small_lookups_only(spark):
    from dealgrid.llm import near_dedup

    for rows, broadcast in ((30_000, True), (30_001, False)):
        joined = near_dedup.attach(spark.range(10), spark.range(rows), "id")
        assert ("strategy=broadcast" in joined._jdf.queryExecution().analyzed().toString()) == broadcast


def test_only_rows_with_a_likely_match_are_moved(spark):
    lookup = spark.range(0, 3_000_000, 100)
    found = {r.id for r in common.likely_in(spark.range(-1, 300_000), lookup, "id").collect()}
    assert found >= set(range(0, 300_000, 100))
    assert len(found) < 0.05 * 300_000


def test_near_duplicates_are_the_same_with_lookups_too_large_to_broadcast(spark, monkeypatch):
    """Made-up texts in pairs that differ in their last word."""
    texts = [(2 * i + k, " ".join(f"w{i}x{j}" for j in range(60)) + f" end{k}") for i in range(50) for k in (0, 1)]
    monkeypatch.setattr(near_dedup, "LOOKUP_ROWS", 0)
    monkeypatch.setattr(near_dedup, "attach", partial(common.attach, broadcast_rows=0))
    got = near_dedup.group_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(100)}
