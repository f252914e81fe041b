"""Quality rules, tokens, personal data, secrets, archives and trained scores."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyflow.llm import captures, fertility, personal_data, secret_findings, tokens, toxicity, web_quality

# Made up for the tests: words, pages, people's data and credentials below belong to nobody.
ODD_TEXTS = ["", " ", "  a  b\n\n c", "it's  we'll\tx\r\n y ", "日本語 テキスト ½²Ⅷ", "\x1c\x1d a\x1c\x85\xa0b", "🎉👩‍👩‍👧 é é", " " * 50 + "x" + "\n" * 9, "a" * 20_000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tokens_equal_tiktoken_and_decode_back(spark):
    coder = tokens.tokenizer(spark).value
    encoder = tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=coder.transducer.ranks, special_tokens={})
    rng = random.Random(1)
    pieces = ["a", "b", "e", "n", "t", "th", "é", " ", "  ", "\n", "'s", "1", "😀", "ñ", "中", "!", "\t", "　"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(3000)]
    rows = tokens.encode_texts(documents(spark, texts)).collect()
    assert all(r.ids == encoder.encode_ordinary(texts[r.doc_id]) for r in rows)
    back = tokens.decode_ids(spark.createDataFrame(rows)).collect()
    assert all(r.text == texts[r.doc_id] for r in back) and len(back) == len(texts)


def test_new_pieces_of_many_texts_are_read_side_by_side(spark, monkeypatch):
    coder = tokens.tokenizer(spark).value
    transducer = coder.transducer
    encoder = tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=transducer.ranks, special_tokens={})
    rng = random.Random(2)
    # Made-up words, some of them very long.
    words = ["".join(rng.choices("aeinrstéñ中", k=rng.choice([3, 9, 20, 200 if i % 99 else 5000]))) for i in range(4000)]
    texts = [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)]
    read_alone, encode = [], transducer.encode
    monkeypatch.setattr(transducer, "encode", lambda piece: read_alone.append(piece) or encode(piece))
    assert [ids.tolist() for ids in coder.encode(texts)] == [encoder.encode_ordinary(text) for text in texts]
    assert len([piece for piece in read_alone if piece not in transducer.ranks]) < tokens.SIDE_BY_SIDE


def test_tokens_stay_right_when_caches_and_tables_overflow(spark, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED", 50)
    monkeypatch.setattr(tokens, "BLOCK_CHARS", 2000)
    coder = tokens.tokenizer(spark).value
    transducer = coder.transducer
    transducer._reached = tokens.Lookup(transducer._reach, 3)
    transducer._apart = tokens.Lookup(transducer._apart._function, 3)
    encoder = tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=transducer.ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choices(["th", "er", "on", "e", " ", " ", "!", "7", "é", "😀"], k=rng.randrange(90))) for _ in range(400)]
    assert [ids.tolist() for ids in coder.encode(texts)] == [encoder.encode_ordinary(text) for text in texts]


def test_tokens_of_null_texts(spark):
    row = tokens.round_trip(documents(spark, [None])).first()
    assert (row.ids, row.n_tokens, row.decoded_sha256) == ([], 0, hashlib.sha256(b"").hexdigest())


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "river", "was", "when", "people", "Some", "between", "carried", "light", "under", "seven"]) + rng.choice(["", "", "s", "ly", "ing"]) for _ in range(n))


def test_quality_figures(spark):
    text = "one two three four five six seven eight nine\n" * 2 + "\n \n#tail <b>&"
    row = fertility.measure_quality(documents(spark, [text])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (20, 2 * 36 + 9, 4, 1, 18)
    assert row.base_failed and not row.kept
    rows = fertility.measure_quality(documents(spark, [None, "", "é " * 19])).collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in rows] == [(0, True, False), (0, True, False), (19, True, False)]


def plain_quality(text):
    """The repetition figures by their definitions, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_quality_figures_equal_their_definitions(spark, monkeypatch):
    monkeypatch.setattr(fertility, "BYTES_AT_ONCE", 300)
    monkeypatch.setattr(fertility, "CACHED_WORDS", 20)
    rng = random.Random(12)
    parts = ["a", "b", "é", "女", " ", "  ", "\n", "\t", "#", "<x>", "\xa0", "\x1c", "\x85", "a b a b a b a b ", "line one\n"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(400)]
    for row in fertility.measure_quality(documents(spark, texts)).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == plain_quality(texts[row.doc_id])


# Plain sentences written for the test.
PROSE = {
    "Cyrillic": "Утром река была спокойна, и рыбаки вышли на лодках задолго до рассвета. Старик сидел у окна и смотрел, как дети бегут по дороге к школе. Вчера в городе открыли новую библиотеку, где можно бесплатно",
    "Greek": "Το πρωί η θάλασσα ήταν ήρεμη και οι ψαράδες βγήκαν με τις βάρκες πριν από την ανατολή. Ο γέρος καθόταν δίπλα στο παράθυρο και κοίταζε τα παιδιά που έτρεχαν στον δρόμο για το σχολείο.",
    "Han": "早上 河水 很 平静, 渔民 们 在 日出 之前 就 乘船 出发 了。 老人 坐在 窗边, 看着 孩子 们 沿着 马路 跑向 学校。 昨天 城里 开了 一家 新 图书馆, 大家 可以 免费 阅读 报纸 和 杂志。 冬天 这里 天黑 得 早, 所以 商店 六点 就 关门。 我的 妹妹 在 车站",
    "Other": "في الصباح كان النهر هادئا وخرج الصيادون بالقوارب قبل شروق الشمس. جلس الرجل العجوز قرب النافذة ينظر إلى الأطفال وهم يركضون نحو المدرسة. بالأمس افتتحت في المدينة مكتبة جديدة يمكن",
}


def test_quality_bands_of_other_scripts(spark):
    rng = random.Random(13)
    # The same few letters in any order, so that no words repeat in a row.
    junk = [" ".join("".join(rng.choices(own[:3].replace(" ", ""), k=rng.randrange(1, 6))) for _ in range(100)) for own in PROSE.values()]
    rows = fertility.measure_quality(documents(spark, [*PROSE.values(), *junk])).orderBy("doc_id").collect()
    assert [(r.script, r.kept) for r in rows] == [(script, True) for script in PROSE] + [(script, False) for script in PROSE]
    assert not any(r.base_failed for r in rows)


def test_quality_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(2)
    syllables = ["ta", "ri", "mon", "el", "su", "ver", "da", "ko", "pen", "il", "or", "ash", "ne", "th", "gu"]
    good = [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)) for n in (60, 300)]
    junk = ["".join(rng.choices("☃☣กሀⴰ", k=9)) + " " for _ in range(1)] * 40 + ["x1#$ " * 100]
    docs = documents(spark, good + junk).withColumn("kept", F.lit("clash"))
    assert sorted(r.doc_id for r in fertility.keep_good(docs).collect()) == [0, 1]


def test_personal_data_is_found_and_masked(spark):
    texts = [
        "Write to a.b@mail.example.com or 10.0.0.255, card 4111 1111 1111 1111.",
        "Call +1 (555) 010-9999 now; 300.1.1.1 and 4111 1111 1111 1112 are nothing. a@b",
        "phone: (555) 010-2345 is local. item 555 010 2345x",
        None,
    ]
    docs = documents(spark, texts * 1)
    found = personal_data.find_personal_data(docs, personal_data.learn(docs)).collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(1, 1, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert found[0].strict == "email:9:29,ip:33:43,card:50:69"
    masked = [r.text for r in personal_data.mask_personal_data(docs).collect()]
    assert masked[0] == "Write to [EMAIL] or [IP], card [CARD]." and masked[3] is None
    assert personal_data.strict_spans("9" * 50_000 + "@" * 50_000) == []


def test_agreeing_labelers_outweigh_a_random_one():
    rng = random.Random(4)
    patterns = {}
    for _ in range(4000):
        real = rng.random() < 0.5
        vote = lambda right: (1 if real else -1) * (1 if rng.random() < right else -1)
        key = (3, (0, vote(0.95), vote(0.9), vote(0.92), vote(0.5)))
        patterns[key] = patterns.get(key, 0) + 1
    model = personal_data.SpanClassifier(patterns)
    assert model.chance(3, (0, 1, 1, 1, -1)) > 0.9 > 0.1 > model.chance(3, (0, -1, -1, -1, 1))


def test_surroundings_overrule_labelers_that_err(spark):
    # Numbers made up for the test.  No list knows "buzz" or "parcel"; what mostly stands next to numbers of either kind shows in the others.
    rng = random.Random(14)
    number = lambda first: f"{first}{rng.randrange(10, 100)} {rng.randrange(100, 1000)} {rng.randrange(1000, 10000)}"
    texts = [f"buzz me {number(rng.choice('2345'))} soon" for _ in range(400)] + [f"parcel lot {number('0')}/x" for _ in range(400)]
    model = personal_data.learn(documents(spark, texts))
    # The labelers take both for the same: no cue, a possible first digit, nothing attached.
    accepted = [bool(model.spans(text)[1]) for text in ("buzz me 255 010 2345 soon", "parcel lot 255 010 2345 now")]
    assert accepted == [True, False]
    span = personal_data.loose_spans("buzz me 255 010 2345 soon", [])[0]
    assert personal_data.votes("buzz me 255 010 2345 soon", span, False) == personal_data.votes("parcel lot 255 010 2345 now", span._replace(start=11, end=23), False)


def test_secrets_are_told_from_long_words(spark):
    rng = random.Random(5)
    key = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = []
    for i in range(120):
        secret = [f"AKIA{key('ABCDEFGHJKLMNPQ23456789', 16)}", f"password={key('0123456789abcdef', 18)}"][i % 2]
        texts.append(f"see the river {secret} and uncharacteristically{key('aeiou', 3)} long words")
    docs = documents(spark, [*texts, None, "", "x" * 30_000]).withColumn("source", F.lit(None).cast("string"))
    findings = secret_findings.propose(docs)
    judged = secret_findings.judge(findings, secret_findings.label_by_form(findings), secret_findings.common_words(docs)).collect()
    assert len(judged) == 241
    assert all((r.chance >= 0.5) == (not r.candidate.startswith(("unch", "xxx"))) for r in judged)
    assert secret_findings.judge(findings.limit(0), secret_findings.label_by_form(findings.limit(0)), []).count() == 0


def test_every_run_is_a_candidate(spark):
    rng = random.Random(8)
    parts = ["a" * 9, "B7" * 8, "key=", ":", " ", "\n", "é", "\x01", "x/y+z-" * 3, "https://"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)] + ["Q1" * 8 + ":" + "Z2" * 8]
    docs = documents(spark, texts).withColumn("source", F.lit("a/b"))
    found = {(r.id, r.finding): (r.before, r.candidate) for r in secret_findings.propose(docs).collect()}
    expected = {}
    for i, text in enumerate(texts):
        for n, m in enumerate(re.finditer(secret_findings.RUN, text)):
            expected[i, n] = m[0]
    assert {k: candidate for k, (_, candidate) in found.items()} == expected
    assert found[300, 1] == ("Q1" * 8 + ":", "Z2" * 8)


def test_assigned_values_of_any_form_are_candidates(spark):
    # Made up for the test: these credentials open nothing.
    texts = {
        'password = "Tr0ub4dor&3"': ["Tr0ub4dor&3"],
        "pwd=hunter2024": ["hunter2024"],
        "{'token': 'a b\\'c', secret => x9!}": ["a b\\'c", "x9!"],
        'secret: "my pwd=q1;z" end': ["my pwd=q1;z", 'q1;z'],
        'password := p4$$, password="" passwd:\n': ["p4$$"],
        "api_key=" + "Ab1" * 8 + ".": ["Ab1" * 8],
        'if password == "": the password is long': [],
    }
    docs = documents(spark, list(texts)).withColumn("source", F.lit("a/b"))
    found = secret_findings.propose(docs).orderBy("id", "finding").collect()
    assert [[r.candidate for r in found if r.id == i] for i in range(len(texts))] == list(texts.values())


def test_short_secrets_are_told_from_code(spark):
    # Made up for the test: these credentials open nothing.
    rng = random.Random(10)
    short = lambda: "".join(rng.choices("abcXYZ", k=4)) + rng.choice("&!#") + str(rng.randrange(100, 999))
    texts = [f'password = "{short()}"' if i % 2 else f"password = {rng.choice(['read_input()', 'None', 'config.value', '$SECRET'])}" for i in range(200)]
    docs = documents(spark, texts).withColumn("source", F.lit("a/b"))
    findings = secret_findings.propose(docs)
    judged = secret_findings.judge(findings, secret_findings.label_by_form(findings), []).collect()
    assert len(judged) == 200 and all((r.chance >= 0.5) == bool(r.id % 2) for r in judged)


def test_forest_overrules_wrong_labels(spark):
    # Made up for the test: these credentials open nothing, and every tenth label is wrong.
    rng = random.Random(15)
    key = lambda letters: "".join(rng.choices(letters, k=20))
    texts = [f"password = {key('0123456789abcdef')}" if i % 2 else f"chapter {key('aeiou')} ends" for i in range(400)]
    findings = secret_findings.propose(documents(spark, texts).withColumn("source", F.lit("a/b")))
    right = F.col("id") % 2
    labelled = findings.withColumn("label", F.when(F.col("id") % 20 < 2, 1 - right).otherwise(right).cast("double"))
    judged = secret_findings.judge(findings, labelled, []).collect()
    assert len(judged) == 400 and all((r.chance >= 0.5) == bool(r.id % 2) for r in judged)


def test_archives_hold_every_page_and_are_found_by_url(spark):
    page = "<p>" + "same " * 40
    rows = [(5, "http://www.a.example/x?q=1", page), (2, "http://b.example", page), (9, None, page), (3, "http://a.example/x?q=1", "short"), (4, "http://[bad", "short"), (6, "u", None)]
    got = {r.page_id: r for r in captures.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        5: ("revisit", 2), 2: ("response", None), 9: ("revisit", 2), 3: ("response", None), 4: ("response", None), 6: ("response", None),
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())


@pytest.mark.parametrize("start", ["", "file:", "file://"])
def test_archive_folders_are_written_in_any_form(spark, tmp_path, start):
    pages = spark.createDataFrame([(1, "http://a.example", "x")], "page_id long, url string, html string")
    entries = captures.write_archives(pages, f"{start}{tmp_path}/warc")
    index = captures.CaptureIndex(f"{start}{tmp_path}/warc", f"{start}{tmp_path}/index", captures.write_index(entries, f"{start}{tmp_path}/index"))
    assert [index.read(line)[1] for line in index.find(captures.url_key("http://a.example"))] == [b"x"]


def test_index_lookup_over_many_blocks_and_files(spark, tmp_path):
    pages = spark.range(500).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://h"), F.col("id") % 50, F.lit(".example/")).alias("url"), F.col("id").cast("string").alias("html")
    )
    entries = captures.write_archives(pages, f"{tmp_path}/warc")
    index = captures.CaptureIndex(f"{tmp_path}/warc", f"{tmp_path}/index", captures.write_index(entries, f"{tmp_path}/index", lines_per_block=7))
    for host in (0, 7, 49):
        found = sorted(int(index.read(line)[1]) for line in index.find(captures.url_key(f"http://H{host}.example")))
        assert found == list(range(host, 500, 50))
    assert list(index.find("com,nobody)/")) == []


def test_good_texts_are_learned_without_bad_labels(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(30, 200)) if i % 4 else f"BUY!! {rng.choice('ABC')}NOW!! " * rng.randrange(10, 60) for i in range(800)]
    docs = documents(spark, texts)
    good = docs.where((F.col("doc_id") % 4 != 0) & (F.col("doc_id") % 3 == 0)).select("doc_id")
    model = web_quality.learn(docs, good)
    assert 0.6 < model.prior < 0.9
    scores = {r.doc_id: r.score for r in web_quality.score_texts(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(i % 4) for i in scores]) > 0.95
    assert 0 <= web_quality.score_texts(documents(spark, [None]), model).first().score <= 1


def test_severity_follows_the_amount_of_toxic_language(spark):
    rng = random.Random(7)
    insults = ["blorkhead", "blorkface", "snargler", "snarglish", "zugnut", "zugnuts"]
    texts = [prose(rng, 60) + " " + " ".join(rng.sample(insults, 1 + i % 6) if i % 5 == 0 else []) for i in range(1000)]
    docs = documents(spark, texts)
    model = toxicity.learn(docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")))
    assert (np.diff(model.thresholds) > 0).all()
    checked = documents(spark, [prose(rng, 50), "a zugnut " + prose(rng, 50), " ".join(insults), None, "blorkish " * 3])
    severity = [r.severity for r in toxicity.grade_texts(checked, model).orderBy("doc_id").collect()]
    assert severity[0] < 0.5 < severity[1] < severity[2] and severity[3] < 0.5


def test_loose_spans_touch_no_strict_one():
    rng = random.Random(9)
    parts = ["555 010 2345", "+1 555 010 2345", " ", "10.0.0.1", "ann (at) example.com", "a@b.example", "4111 1111 1111 1111", ", "]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=12))
        strict = personal_data.strict_spans(text)
        covered = {i for s in strict for i in range(s.start, s.end)}
        loose = personal_data.loose_spans(text, strict)
        everything = personal_data.loose_spans(text, [])
        assert loose == [s for s in everything if covered.isdisjoint(range(s.start, s.end))]


def test_untrained_scores_are_neutral(spark):
    docs, none = documents(spark, ["some text", None]), documents(spark, ["x"]).limit(0)
    for all_docs, good in ((docs, none), (none, none)):
        model = web_quality.learn(all_docs, good)
        assert [r.score for r in web_quality.score_texts(docs, model).collect()] == [0.5, 0.5]
    for labels in (none, docs):
        model = toxicity.learn(docs, labels.select("doc_id", F.lit(1).alias("toxic")))
        assert [(r.severity, r.grade, r.toxic) for r in toxicity.grade_texts(docs, model).collect()] == [(pytest.approx(0), 0, False)] * 2


def empty_results(none):
    """Every operator on a table without rows, with columns that clash with names the operators use themselves."""
    yield fertility.measure_quality(none)
    yield fertility.keep_good(none)
    yield tokens.round_trip(none)
    yield personal_data.find_personal_data(none, personal_data.learn(none))
    yield personal_data.mask_personal_data(none)
    yield web_quality.score_texts(none, web_quality.learn(none, none))
    yield toxicity.grade_texts(none, toxicity.learn(none, none.withColumn("toxic", F.lit(1))))
    yield captures.archive_pages(none.selectExpr("doc_id AS page_id", "text AS url", "text AS html", "key", "digest"))
    findings = secret_findings.propose(none)
    yield secret_findings.judge(findings, secret_findings.label_by_form(findings), secret_findings.common_words(none))


def test_empty_tables(spark):
    clashing = {name: F.lit("x") for name in ("id", "body", "kept", "ids", "score", "key", "digest", "source", "parts", "strict")}
    for result in empty_results(documents(spark, ["x"]).limit(0).withColumns(clashing)):
        assert result.count() == 0


def test_columns_with_clashing_names_and_repeated_rows(spark):
    clashing = {name: F.lit("x") for name in ("id", "body", "kept", "ids", "score", "severity", "n_words", "key", "digest", "source", "parts", "path")}
    docs = spark.createDataFrame([(1, "hello a@b.example"), (1, "hello a@b.example"), (None, None)], "doc_id long, text string").withColumns(clashing)
    for result in (
        fertility.measure_quality(docs),
        tokens.round_trip(docs),
        personal_data.find_personal_data(docs, personal_data.learn(docs)),
        web_quality.score_texts(docs, web_quality.learn(docs, docs)),
        toxicity.grade_texts(docs, toxicity.learn(docs, docs.withColumn("toxic", F.lit(0)))),
    ):
        assert sorted(str(r.doc_id) for r in result.collect()) == ["1", "1", "None"]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and [r.text for r in masked.collect()] == ["hello [EMAIL]", "hello [EMAIL]", None]
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.repeat("text", F.lit(9)).alias("html"), "key", "digest", "id")
    got = captures.archive_pages(pages).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in got) == [("1", "response", None)] * 2 + [("None", "response", None)]


def test_held_out_good_texts_are_recognised(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    scores = web_quality.document_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").collect()
    for quality in (0, 1):
        assert np.mean([r.predicted == quality for r in scores if r.quality == quality]) >= 0.9
