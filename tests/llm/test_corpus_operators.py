"""Corpus operators against brute-force versions on small tables with odd rows."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from profilekit.llm import decontaminate, lengths, line_rules, main_text, near_dedup, packing, quality, quotes, reshard, secrets
from profilekit.llm.tokens import WordEncoder, tokenizer_path

SENTENCE = "the quiet river moves past seven old stone houses before it reaches the harbour wall"
# Odd texts made up for the tests: null, blank, repeated, long and non-ASCII ones.
TEXTS = [None, "", " \n\t", SENTENCE, SENTENCE, "Éa ça va ΣΑΣ it's 42!", "a b", "x" * 5000, f"{SENTENCE}.\n" * 40, "### *** a|b"]
CLASHING = ("h", "part", "row", "hash", "text_key", "label", "labelled_id", "secrets", "kept_id", "shard", "placed_id")
SCHEMA = "doc_id long, text string, source string, id string, ids string, " + ", ".join(f"{c} int" for c in CLASHING)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like those the operators use inside."""
    rows = [(i, t, f"s{i % 3}", "x", "y", *(0 for _ in CLASHING)) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, SENTENCE, None, *rows[0][3:])], SCHEMA)


def test_simhash_matches_bit_counting():
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_dedup.simhash((text or "").encode(), 3) == expected


@pytest.mark.parametrize("paired", [near_dedup.PAIRED_MEMBERS, 1])
def test_links_connect_exactly_the_close_fingerprints(spark, monkeypatch, paired):
    monkeypatch.setattr(near_dedup, "PAIRED_MEMBERS", paired)
    rng = np.random.default_rng(5)
    values = {int(v) for v in rng.integers(0, 1 << 63, 40)}
    for v in list(values)[:12]:
        for bits in ((1,), (3, 60), (20, 21, 22), (5, 6, 7, 8)):
            values.add(v ^ sum(1 << b for b in bits))
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    links = [tuple(r) for r in near_dedup.link_fingerprints(frame).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)

    def groups(edges):
        label = {v: v for v in values}
        for _ in values:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups(links) == groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])


def test_one_document_of_each_group_stays(docs):
    grouped = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert grouped[0] == grouped[1] == grouped[2] == 0 and grouped[4] == grouped[3] == grouped[None] == 3
    kept = near_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(grouped.values()))


def test_quality_separates_held_out_noise(spark):
    rng = np.random.default_rng(1)
    words = SENTENCE.split()
    good = [" ".join(rng.choice(words, 60)).capitalize() + "." for _ in range(60)]
    noisy = [" ".join(f"{w}***" for w in rng.choice(words, 60)) for _ in range(60)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *noisy, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    model = quality.fit_quality(frame, labels)
    scores = {r[0]: r[1] for r in frame.select("doc_id", quality.quality_score(frame.text, model)).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(1, 120, 2))
    assert 0 <= scores[120] == scores[121] <= 1
    assert quality.fit_quality(frame, labels.where("false")).scores(np.zeros((2, quality.STATISTICS))).tolist() == [0.5, 0.5]


def test_windows_match_a_direct_search():
    rng = np.random.default_rng(3)
    items = [(str(i), " ".join(rng.choice(list("abc"), n)).encode()) for i, n in enumerate([0, 1, 3, 5, 9, 14])]
    automaton = decontaminate.SuffixAutomaton(items, 5)
    for _ in range(200):
        words = [w.encode() for w in rng.choice(list("abcd"), 30)]
        hit, owners = set(), set()
        for name, text in items:
            item = text.split()
            size = min(5, len(item))
            for i in range(len(item) - size + 1) if size else ():
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == item[i : i + size]:
                        hit |= set(range(j, j + size))
                        owners.add(name)
        ranges, found = automaton.matches(words)
        assert {w for a, b in ranges for w in range(a, b)} == hit and found == owners


def test_contaminated_documents_go_and_long_spans_are_cut(spark, docs):
    items = spark.createDataFrame([(1, SENTENCE), (2, None), (1, SENTENCE)], "item_id long, text string")
    kept = decontaminate.remove_contamination(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 5, 6, 7, 9}
    page = spark.createDataFrame([("so " * 400 + SENTENCE.upper() + ". End",)], "text string")
    assert decontaminate.remove_contamination(page, items).collect() == page.collect()
    assert decontaminate.remove_contamination(page, items, max_span=13).first()[0] == "so " * 400 + ". End"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_many_small_automata_find_what_one_finds(spark, monkeypatch, broadcast_bytes):
    rng = np.random.default_rng(5)
    some = lambda n, size: [" ".join(rng.choice(list("abcdé"), size)) for _ in range(n)]
    items = spark.createDataFrame([*enumerate(some(40, 6)), (None, "a b"), (50, None), (51, "")], "item_id long, text string")
    texts = spark.createDataFrame([(t,) for t in [*some(60, 40), None, ""]], "text string").repartition(2)
    overlap = lambda: sorted(texts.select("text", decontaminate.find_overlap(texts.text, items, window=5)).collect(), key=repr)
    spans = lambda rows: [(r[0], r[1].n_words, sorted({w for s in r[1].spans for w in range(s.start, s.end)}), r[1]["items"]) for r in rows]
    want = spans(overlap())
    assert any(hit for _, _, hit, _ in want)
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", 20)
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert spans(overlap()) == want


def test_texts_are_gathered_so_that_each_automaton_serves_many():
    batches = [pd.Series([b"x" * 4, None]), pd.Series([b"y" * 7]), pd.Series([b""]), pd.Series([b"z"])]
    assert [len(t) for t in decontaminate._gathered(batches, 10)] == [3, 2]
    assert list(decontaminate._gathered([], 10)) == []


def test_flow_moves_the_fewest_bytes():
    for supplies, capacities in (([90, 5, 5], [25, 25, 25, 25]), ([10, 40], [50]), ([0, 7, 7, 7], [7, 7, 7])):
        flow = reshard.cheapest_flow(supplies, capacities)
        assert [sum(f.values()) for f in flow] == supplies
        stays = sum(f.get(i, 0) for i, f in enumerate(flow))
        assert stays == sum(map(min, supplies, capacities))


def test_resharding_is_even_gapless_and_rewritten(spark, scratch):
    frame = spark.createDataFrame([(i % 900, "y" * (i % 97)) for i in range(1000)] + [(None, None)] * 3, "doc_id long, text string")
    placed = reshard.reshard(frame, frame.doc_id * 0, shards=7).cache()
    rows = placed.collect()
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert len(rows) == 1003 and max(sizes.values()) - min(sizes.values()) <= 97 + 16
    for shard in range(7):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    reshard.reshard(frame, frame.doc_id * 0, 7, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert {r["shard"]: r["count"] for r in written.groupBy("shard").count().collect()} == Counter(r["shard"] for r in rows)
    assert sorted(spark.read.parquet(f"{scratch}/shards").select("doc_id", "text").collect(), key=repr) == sorted(frame.collect(), key=repr)


@pytest.mark.parametrize("old, new", [(3, 8), (8, 4)])
def test_rewriting_keeps_every_copy_when_growing_and_shrinking(spark, scratch, old, new):
    # 200 documents, each held once in every old shard; shard 0 holds some more.
    rows = [(i, "y" * (i % 50), s) for i in range(200) for s in range(old)] + [(1000 + i, "z", 0) for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lies_in int")
    sized = frame.select(reshard.size_of(frame.text).alias("size"), *[
        c.alias(n) for c, n in zip(reshard._block(frame.lies_in, "doc_id", "text"), ("old_shard", "block"))])
    plan = reshard.plan_moves(sized, new)
    written, emptied = reshard.rewrite_affected(frame, frame.lies_in, plan, f"{scratch}/out")
    after = spark.read.parquet(f"{scratch}/out").select("doc_id", "text", "lies_in").collect()
    kept = [r for r in rows if r[2] not in written and r[2] not in emptied]
    assert sorted([*map(tuple, after), *kept]) == sorted(rows)
    assert emptied == list(range(new, old)) and set(written) <= set(range(new))


def test_word_wise_ids_equal_those_of_whole_texts():
    plain, fast = Tokenizer.from_file(tokenizer_path()), WordEncoder(tokenizer_path())
    for text in [t or "" for t in TEXTS] + ["don't STOP... ﬁne Ǆ é İx 東京 ½ a\x1cb   c'S 'Re!?"]:
        assert np.frombuffer(fast.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_pieces_restore_every_document(docs):
    encoder = WordEncoder(tokenizer_path())
    pieces = packing.pack_documents(docs.repartition(3), tokenizer_path(), sequence_tokens=64).collect()
    whole = Counter()
    open_piece = b""
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        open_piece += p["ids"]
        assert len(p["ids"]) == 4 * p["length"] > 0
        if p["start"] + p["length"] == p["doc_tokens"]:
            whole[p["doc_id"], bytes(open_piece)] += 1
            open_piece = b""
    end = np.array([1], "<u4").tobytes()
    assert whole == Counter((r["doc_id"], encoder.encode((r["text"] or "").encode()) + end) for r in docs.collect())
    filled = Counter()
    for p in pieces:
        filled[p["sequence_id"]] += p["length"]
    assert all(n == 64 for s, n in filled.items() if s < max(filled))


def test_length_sums_match_each_document(docs):
    encoder = WordEncoder(tokenizer_path())
    sizes = [len(encoder.encode((r["text"] or "").encode())) // 4 for r in docs.collect()]
    for r in lengths.length_histogram(docs, tokenizer_path()).collect():
        limit = r["length"]
        assert r["documents"] == sizes.count(limit)
        assert r["documents_over"] == sum(n > limit for n in sizes) and r["tokens_over"] == sum(n for n in sizes if n > limit)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in sizes)


def test_secrets_are_found_judged_and_masked(spark):
    # Credentials made up for the test.
    shared, own = "AKIA" + "EXAMPLE0" * 2, "tok3n" * 5
    rows = [(i, f"é😀 key {shared} end", f"s{i}") for i in range(4)]
    rows += [(9, f'secret: token = abcdef; PassWord="{own}", {"0f" * 12}', "s1"), (10, None, None), (11, "token: short", "s2")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in secrets.scan_secrets(frame).collect()}
    assert found[0]["spans"] == "access:7:27" and found[0]["live_spans"] == ""
    text = rows[4][1]
    first, last = text.index("PassWord"), text.index("0f0f")
    assert found[9]["spans"] == f"assign:{first}:{text.index(own) + 25},hex:{last}:{last + 24}" == found[9]["live_spans"]
    assert found[10]["spans"] == found[11]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(frame).collect()}
    assert masked[0] == "é😀 key <example-secret> end" and masked[10] is None and masked[11] == "token: short"
    assert masked[9] == 'secret: token = abcdef; <secret>", <secret>'


def test_names_and_addresses_are_no_secrets(spark):
    # Credentials and addresses made up for the test.
    names = [
        "see https://example.com/org/2020/05/13/some-article-name?id=x7Kq9ZtR2mWv4LpB8sNd1", "org/2020/05/13/some-article-name", "state-of-the-art-2020-edition",
        "id 550e8400-e29b-41d4-a716-446655440000", "user-550e8400-e29b-41d4-a716-446655440000", "JavaScriptES2020ModuleSupport",
    ]
    keys = ["x7Kq9ZtR2mWv4LpB8sNd1", "wJ4lrXUtn/K7MDENG+bPxRf2CYzQ8", "9233A8ECF7C5B09FE594", "ghp_k2v9x0q7b4m1z8t3"]
    rows = [(i, t, f"s{i}") for i, t in enumerate([*names, *keys, f"https://me:{keys[0]}@example.com/a"])]
    masked = secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r["text"] for r in sorted(masked)] == [*names, *["<secret>"] * len(keys), "https://me:<secret>@example.com/a"]


def test_line_counts_and_verdicts(docs):
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        inside = {j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        report = line_rules.inspect_lines((text or "").encode())
        assert (report.n_words, report.word_chars, report.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert report.n_dup_lines == len(lines) - len(set(lines))
    article = "\n".join(f"Line {' '.join(w + i for w in SENTENCE.split())}." for i in "abcd")
    menu = "\n".join(" | ".join(f"entry{i}{j}" for i in range(20)) for j in range(4))
    frame = docs.sparkSession.createDataFrame([(1, article), (2, menu), (3, f"{article}\nAccept all cookies")], "doc_id long, text string")
    judged = {r["doc_id"]: r for r in line_rules.judge_documents(frame).collect()}
    assert [judged[i]["kept"] for i in (1, 2, 3)] == [True, False, True] and judged[3]["cleaned"] == article
    assert not any(r["kept"] for r in line_rules.judge_documents(docs).collect())


def test_menus_and_shouting_fail_and_prose_with_figures_passes():
    prose = [
        "A heading", "", "Profit rose 5% to $3m, costs fell 2% to $1m", "and the rest - about 4% - stayed as it was.", "",
        "200 g flour", "3 eggs", "100 g sugar", "1 lemon", "Mix it all.",
    ]
    noise = [
        "Home > Shoes > Boots", "Home · News · Contact us", "Start / Shop / Help", "Home", "News", "Our team", "Contact",
        "WE SELL ALL THE BEST SHOES IN TOWN TODAY.",
    ]
    end = ["So it ended.", "words that lead nowhere and have no end"]
    report = line_rules.inspect_lines("\n".join([*noise, *prose, *end]).encode())
    assert [x.decode() for x in report.kept_lines] == [*prose, end[0]]


def test_main_text_of_marked_and_unmarked_pages():
    story = f"{SENTENCE.capitalize()} &amp; beyond.\n  It ends <i>here</i>."
    clean = f"{SENTENCE.capitalize()} & beyond. It ends here."
    around = ('<header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>', "<footer>&copy; us</footer>")
    marked = f"<html><head><title>T</title><style>p{{}}</style></head><body>{around[0]}<article><header><h2>Up</h2></header><p>{story}<div class=ad>Buy</div><aside>More</aside><p>Yes.<form><input>Send</form></article><section id=comments><article class=comment><p>First!</article></section>{around[1]}"
    assert main_text.main_text(marked) == f"Up\n{clean}\nYes."
    plain = f"<body>{around[0]}<div><a href=/>Start</a></div><div><h2>Up</h2><p>{story}</p><p>{story}</p></div>{around[1]}</body>"
    assert main_text.main_text(plain) == f"Up\n{clean}\n{clean}"
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<script>var a='<p>x</p>'")] == [""] * 4


@pytest.mark.parametrize(
    "odd",
    [
        "<![foo[x]]>{}",
        "<![ 1]>{}<![endif]>",
        "{}<!-- never closed <p>more</p>",
        "<!-->{}<!-- a > b -->",
        "<p class=ad>Buy<div>{}</div>",
        "<ul><li class=menu>Home</ul>{}",
        "<ul><li class=menu>Home<ul><li>Sub<li>Other</ul></li></ul>{}",
        "<div class=menu><div>Home</div>Start</div>{}",
    ],
)
def test_main_text_of_sloppy_markup(odd):
    assert main_text.main_text(odd.format(SENTENCE)) == SENTENCE


@pytest.mark.parametrize(
    "page, rest",
    [
        ("<div><p>{}</p></div><table><tr><td>Ada</td><td>36</td></tr><tr><td>Bo</td><td>7</td></tr></table>", ["Ada", "36", "Bo", "7"]),
        ("<div><div><p>{}</p></div><div><p>So be it.</p></div></div><div><div><p>The end.</p></div></div>", ["So be it.", "The end."]),
        ("<p>{}</p><aside>More</aside><div class=ad>Buy</div><p>The end.</p><footer>Us</footer><div>Imprint</div>", ["The end."]),
        ("<p>{}</p><p><a href=/r>The report</a></p><p>The end.</p><ul><li><a>A</a><li><a>B</a><li><a>C</a></ul><p>Imprint</p>", ["The report", "The end."]),
    ],
)
def test_unmarked_pages_keep_short_lines_of_the_text(page, rest):
    long = f"{SENTENCE} and {SENTENCE}"
    assert main_text.main_text(f"<body><nav>Home</nav>{page.format(long)}</body>").split("\n") == [long, *rest]


def test_teasers_in_article_elements_do_not_replace_the_text():
    text = [f"{SENTENCE} and {SENTENCE}"] * 3 + ["The end."]
    teasers = "".join(f"<article><h3><a href=/{i}>Story {i}</a></h3><p>{SENTENCE}</p></article>" for i in range(4))
    assert main_text.main_text(f"<body><div>{''.join(f'<p>{t}</p>' for t in text)}</div>{teasers}</body>").split("\n") == text


def test_odd_columns_do_not_disturb_fitting_and_masking(docs, scratch):
    labels = docs.sparkSession.createDataFrame([(3, 1), (4, 0), (8, 1), (9, 0), (None, 1), (5, None)], "doc_id long, quality int")
    assert quality.fit_quality(docs, labels).share == 3 / 5
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    reshard.reshard(docs.drop("shard"), docs.doc_id % 2, 2, f"{scratch}/odd-columns")
    assert docs.sparkSession.read.parquet(f"{scratch}/odd-columns").count() == docs.count()


def test_replies_join_the_messages_they_quote(spark):
    # Mails made up for the test.
    mails = [
        (1, "Shall we meet?"),
        (2, "Yes, Monday.\n\nOn 3 May, Ann wrote:\n> Shall we  meet?"),
        (3, "Fine.\n> Yes, Monday.\n>\n>> Shall we meet?"),
        (4, "Late reply\n> Yes, Monday."),
        (5, "Shall we meet?"),
        (6, "No parent\n> Unknown text"),
        (7, None),
    ]
    rows = {r["message_id"]: r for r in quotes.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert {i: (r["thread_id"], r["parent_id"], r["depth"]) for i, r in rows.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 2, 2), 5: (5, None, 0), 6: (6, None, 0), 7: (7, None, 0),
    }
    assert rows[2]["text"] == "Yes, Monday." and rows[3]["text"] == "Fine."
    assert quotes.quote_levels("a\n" + ">" * 100_000 + " b\n>> c") == ["a", "", "c", "b"]


def test_replies_to_copied_messages_stay_in_their_conversation(spark):
    # Mails made up for the test: 40 conversations that open with the same words.
    mails = [m for i in range(0, 400, 10) for m in ((i, "Any news?"), (i + 1, f"Not from {i}.\n> Any news?"), (i + 2, f"Pity.\n> Not from {i}.\n>> Any news?"))]
    rows = quotes.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert len(rows) == len(mails)
    assert all((r["thread_id"], r["depth"]) == (r["message_id"] // 10 * 10, r["message_id"] % 10) for r in rows)


def test_replies_that_quote_a_part_find_their_message(spark):
    # Mails made up for the test.
    mails = [
        (1, "Hello Ann.\n\nThe boat leaves at nine. Bring a coat.\n\nWe eat on board."),
        (2, "Hello Ann.\n\nThe shop is closed."),
        (3, "I will.\n> The boat leaves at nine. Bring\n> a coat."),
        (4, "Good.\n> Hello Ann.\n>\n> The boat leaves at nine."),
        (5, "Who?\n> Hello Ann.\n>\n> Nobody here has ever written this sentence."),
    ]
    rows = quotes.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in rows} == {1: None, 2: None, 3: 1, 4: 1, 5: None}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    results = (
        near_dedup.near_duplicate_groups(none), near_dedup.keep_one_per_group(none), decontaminate.remove_contamination(none, items),
        reshard.reshard(none, none.doc_id), packing.pack_documents(none, tokenizer_path()), lengths.length_histogram(none, tokenizer_path()),
        secrets.scan_secrets(none), secrets.mask_secrets(none), line_rules.judge_documents(none),
        quotes.link_quotes(none.select(none.doc_id.alias("message_id"), "text")),
    )
    assert all(r.isEmpty() for r in results)


ARTICLE_TEXT = [f"{SENTENCE.capitalize()}, part {i}." for i in range(6)]
PARAGRAPHS = "".join(f"<p>{t}</p>" for t in ARTICLE_TEXT)


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar">{0}</div>',
    '<div class="site no-sidebar"><article>{0}</article></div>',
    "<form action=/>{0}<input><button>Go</button></form>",
    '<div class="modal"><div class="banner"><main>{0}</main></div></div>',
    '<div>{0}</div><div class="ad-slot-2">Buy now</div><div id="site-footer">Us</div><section class=comments><p>{1}</p></section>',
])
def test_wrappers_named_like_boilerplate_keep_the_text(page):
    comments = f"{SENTENCE}. " * 20  # reader comments longer than the article
    assert main_text.main_text(f"<body><nav>Home</nav>{page.format(PARAGRAPHS, comments)}</body>").split("\n") == ARTICLE_TEXT


def test_names_inside_an_article_are_no_boilerplate():
    page = f'<article>{PARAGRAPHS}<section id="related-work"><h2 id="search">Search</h2><p class="share-price">Up 3 %.</p></section></article>'
    assert main_text.main_text(page).split("\n") == [*ARTICLE_TEXT, "Search", "Up 3 %."]


def test_regions_are_kept_by_their_highest_window_sum():
    rng = np.random.default_rng(9)
    for _ in range(60):
        regions = [["w" * int(n) for n in rng.integers(1, 90, rng.integers(1, 9))] for _ in range(3)]
        sums = [max(sum(map(len, r[i : i + 3])) for i in range(len(r))) for r in regions]
        want = [t for r, n in zip(regions, sums) if n > min(86, max(sums) / 2) for t in r]
        html = "<nav>x</nav>".join("".join(f"<p>{t}</p>" for t in r) for r in regions)
        assert main_text.main_text(html).split("\n") == want


# Prose made up for the test, in scripts and forms without full stops or with words of notices.
@pytest.mark.parametrize("line", [
    "แม่น้ำไหลผ่านบ้านหินเก่าเจ็ดหลัง {0} ก่อนจะถึงกำแพงท่าเรือในยามเช้า {0}ข",
    "မြစ်သည် ကျောက်အိမ်ဟောင်း {0} လုံးကို ဖြတ်၍ ဆိပ်ကမ်းသို့ ရောက်သည်။",
    "The river {0} moves past the stones\nAnd {0} the harbour sleeps alone",
    "The court held in case {0} that the copyright stayed with author {0}.",
    "Readers {0} who subscribe to the idea say that plan {0} will work.",
])
def test_prose_of_other_kinds_is_kept(line):
    report = line_rules.inspect_lines("\n".join(line.format(f"{i}a") for i in range(20)).encode())
    assert report.kept_words == report.n_words
    notices = ["Accept all cookies", "Copyright 2020 Us. All rights reserved.", "Home | News | Shop | Help"]
    assert not any(n.encode() in line_rules.inspect_lines("\n".join([*ARTICLE_TEXT, *notices, "The end."]).encode()).kept_lines for n in notices)
