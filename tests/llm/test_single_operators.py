"""Operators that judge, replace or score each document, and the source mix."""

from __future__ import annotations

import collections
import random
import re
import string
import time
import unicodedata
from ipaddress import IPv6Address

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from made_texts import sentence
from pyspark.sql import functions as F

from beatcast.llm import language, mixing, pii, quality_model, quality_rules, recurrent, toxicity
from beatcast.llm.surrogates import HINT, Permutation, Surrogates
from beatcast.llm.tables import corpus_table

LETTERS = {"xx": "abcdefgh", "yy": "mnopqrst", "zz": "жзийклмн"}


def test_languages_of_unseen_texts(make_docs, odd_texts):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 40, LETTERS[lang]), lang) for i, lang in enumerate(list(LETTERS) * 20)]
    model = language.language_prototypes(make_docs([*rows, (99, "abc", None), (98, None, "xx")]))
    assert model[0] == ["xx", "yy", "zz"]
    new = [(i, sentence(rng, 15, LETTERS[lang]), lang) for i, lang in enumerate(list(LETTERS) * 10)]
    docs = make_docs(new)
    got = language.identify_language(docs, *model)
    assert all(r.lang_pred == r.row.lang and 0 < r.score <= 1 for r in got.collect())
    assert got.select("row.*").columns == docs.columns
    odd = language.identify_language(make_docs(list(enumerate(odd_texts))), *model).collect()
    for r in odd:
        has_letter = any(c.isalpha() for c in r.row.text or "")
        assert (r.lang_pred == "und") == (not has_letter) and 0 <= r.score <= 1
        assert r.row.text == odd_texts[r.row.doc_id]


def test_languages_without_labels(make_docs):
    docs = make_docs([(1, "abc")])
    assert [r.lang_pred for r in language.identify_language(docs, *language.language_prototypes(docs)).collect()] == ["und"]
    assert language.with_language(make_docs([])).count() == 0


def test_unlabelled_documents_stay_and_get_a_language(make_docs):
    rng = random.Random(9)
    texts = [sentence(rng, 30, LETTERS[lang]) for lang in ("xx", "yy")] * 4
    rows = [(i, text, None) for i, text in enumerate(texts)] + [(90, "12 !", None), (91, None, None)]
    docs = make_docs(rows)
    kept = language.with_language(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(i, None) for i in range(8)]
    labels = ["xx", "yy", "xx", "yy", None, None, "und", "und"]
    some = make_docs([(i, text, lang) for (i, text, _), lang in zip(rows, [*labels, "xx", "yy"])])
    assert sorted((r.doc_id, r.lang) for r in language.with_language(some).collect()) == list(enumerate(["xx", "yy"] * 4))


def test_language_mix(spark, mid_dir):
    found = spark.createDataFrame(
        [("a", "one two\u3000three", "en", 0.5), ("a", "four", "en", 0.7), ("a", None, "und", 0.0), (None, "12", "und", 0.0)],
        "source string, text string, lang_pred string, score double",
    )
    got = {(r.source, r.language): tuple(r)[2:] for r in language.language_mix(found).collect()}
    assert got == {("a", "en"): (2, 4, pytest.approx(0.6)), ("a", None): (1, 0, None), (None, None): (1, 1, None)}
    docs = corpus_table(spark, mid_dir, "documents")
    assert language.language_mix_report(spark, mid_dir).agg(F.sum("documents")).first()[0] == docs.count()


def test_text_counts_match_brute_force(make_docs, odd_texts):
    rng = random.Random(2)
    texts = [*odd_texts, "la " * 90, "a b c a b c a b", "a b c x a b c", "#1 | *two*\nsame\nsame\n \n \nsame", sentence(rng, 80, "ab")]
    docs = make_docs([*enumerate(texts), (0, texts[0])])
    got = quality_rules.filter_by_rules(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.filter_by_rules(make_docs([])).count() == 0


def test_rule_order_does_not_change_verdicts(make_docs):
    rng = random.Random(3)
    texts = [sentence(rng, 60), sentence(rng, 60).upper(), "* " * 40 + sentence(rng, 60), "1234 " * 3 + sentence(rng, 70, "123456789")]
    counted = quality_rules.with_text_counts(make_docs(list(enumerate(texts))))
    names = list(quality_rules.RULES)
    verdicts = [
        [r[1] is None for r in counted.select("doc_id", quality_rules.rejected_by(quality_rules.RULES, order)).sort("doc_id").collect()]
        for order in (names, names[::-1])
    ]
    assert verdicts == [[True, False, False, False]] * 2
    assert sorted(quality_rules.rule_order(counted, quality_rules.RULES)) == sorted(names)


@pytest.mark.parametrize("size", [2, 10, 1000, 257])
def test_permutations_are_one_to_one(size):
    moved = [Permutation(size, b"key")(i) for i in range(size)]
    assert sorted(moved) == list(range(size)) and all(i != j for i, j in enumerate(moved))


# Every value here is made up for the test.
PRIVATE = (
    "Write to jo.doe42@mail.example.org or call +1 (212) 555-0142 or 212-555-0142 from 192.0.2.17. "
    "Card 4111 1111 1111 1111, number 078-05-1120, account DE89 3704 0044 0532 0130 00, password=hunter2secret. "
    "Mrs. Jane Smith met Mr Smith; Jane left."
)


def test_surrogates_keep_format_and_identity():
    new, count = Surrogates(b"key").replace(PRIVATE)
    assert count == 10
    for old in ("jo.doe42", "212", "192.0.2.17", "1111 1111", "078-05", "3704", "hunter2", "Jane", "Smith"):
        assert old not in new
    shape = [re.sub("[a-z]", "a", re.sub(r"\d", "9", text.split(" from ")[0])) for text in (new, PRIVATE)]
    assert shape[0] == shape[1]
    assert re.fullmatch(r".*\+1 \((\d{3})\) (\d{3}-\d{4}) or \1-\2 from .*", new)
    card = re.search(r"Card ([\d ]+)", new)[1].replace(" ", "")
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    given, family, again, alone = re.search(r"Mrs\. (\w+) (\w+) met Mr (\w+); (\w+) left", new).groups()
    assert family == again and given == alone
    assert Surrogates(b"key").replace(PRIVATE) == (new, count) != Surrogates(b"other").replace(PRIVATE)


# Account numbers from the countries' published examples, not anyone's.
ACCOUNTS = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "NO93 8601 1117 947",
            "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466", "DE89 3704 0044 0532 0130 00"]


@pytest.mark.parametrize("after", ["", " EUR", " BANK 2024", " 12 A", " TRANSFERRED", ", paid"])
def test_account_numbers_before_other_words(after):
    for account in [*ACCOUNTS, *(a.replace(" ", "") for a in ACCOUNTS)]:
        new, count = Surrogates(b"key").replace(f"To {account}{after}")
        assert count == 1 and account[5:] not in new
        assert new.startswith(f"To {account[:2]}") and new.endswith(after) and len(new) == len(f"To {account}{after}")
        assert new[3 : 3 + len(account)].count(" ") == account.count(" ")


def test_numbers_after_what_is_no_account():
    # A made-up card number; AB12 and the first account take its groups for theirs.
    for before, n in (("AB12", 1), (ACCOUNTS[2], 2)):
        new, count = Surrogates(b"key").replace(f"{before} 4111 1111 1111 1111")
        assert count == n and "1111 1111" not in new


# Made-up people and addresses.
@pytest.mark.parametrize(("text", "private"), [
    ("Then Anna Keller left.", "Anna Keller"),
    ("By Dr. Anna Keller", "Anna Keller"),
    ("Ask Prof. Keller now", "Keller"),
    ("Frau Prof. Dr. Keller kam", "Keller"),
    ("Mme Dubois était là", "Dubois"),
    ("With John McDonald and María de la Cruz", "John McDonald María Cruz"),
    ("Dr. A. O'Brien", "O'Brien"),
    ("Вчера Ольга Смирнова ушла", "Ольга Смирнова"),
    ("From 2001:db8::8a2e:370:7334.", "8a2e 7334"),
    ("At FE80::ABCD:EF, up", "ABCD"),
    ("At fd12:3456:789a:0001:0000:0000:0000:00ab", "3456 789a 00ab"),
])
def test_names_without_gendered_titles_and_long_addresses(text, private):
    new, count = Surrogates(b"key").replace(text)
    assert count >= 1 and not any(part in new for part in private.split())
    kept = [word for word in re.findall(r"\w+", text) if word not in re.findall(r"\w+", private)] if ":" not in text else text.split()[:1]
    assert all(word in new for word in kept)
    assert pc.match_substring_regex(pa.array([text]), HINT)[0].as_py()


def test_one_person_with_and_without_title():
    new, _ = Surrogates(b"key").replace("Mrs. Anna Keller came. Anna Keller and Dr. Keller sat. Anna left.")
    first, family = re.match(r"Mrs\. (\w+) (\w+) came", new).groups()
    assert new == f"Mrs. {first} {family} came. {first} {family} and Dr. {family} sat. {first} left."


def test_one_address_in_all_its_forms():
    forms = ["2001:db8::1:2", "2001:DB8::1:2", "2001:0db8:0000:0000:0000:0000:0001:0002"]
    assert len({IPv6Address(Surrogates(b"key").replace(form)[0]) for form in forms}) == 1
    for text in ("2024:10:12 12:30:45", "7931824386410944", "01.02.2003 or 01-02-2003 12", "0.25 12 34 5678", "Foo::bar std::vector x[1::2] 3:4:5", "an anna keller; Anna left. Keller came"):
        assert Surrogates(b"key").replace(text) == (text, 0)


def test_people_keep_their_own_names_in_all_texts():
    rng = random.Random(4)
    names = sorted({f"K{sentence(rng, 1, string.ascii_lowercase)}" for _ in range(3000)})
    together, _ = Surrogates(b"key").replace(". ".join(f"Mr {name}" for name in names))
    made = together.replace("Mr ", "").split(". ")
    assert len(set(made)) == len(names) and not any(map(str.__eq__, made, names))
    for name, new in zip(names[::100], made[::100]):
        assert Surrogates(b"key").replace(f"So Dr. {name} left")[0] == f"So Dr. {new} left"


# Made-up sentences in which words look like names.
@pytest.mark.parametrize(("text", "kept"), [
    ("Dr. March came in March", "came in March"),
    ("Mr. Brown saw a Brown bear", "saw a Brown bear"),
    ("Mr. Brown of Brown University", "of Brown University"),
    ("At Victoria Station near Martin Luther University", "At Victoria Station near Martin Luther University"),
])
def test_words_that_also_are_names(text, kept):
    new, count = Surrogates(b"key").replace(text)
    assert new.endswith(kept) and count == (text != kept)
    assert text == kept or text.split()[1] not in new.removesuffix(kept)


# Made-up numbers.
@pytest.mark.parametrize("number", [
    "06 12 34 56 78", "020 7946 0958", "0049 30 12345678", "+49 30 12345678", "(030) 1234567", "030/1234567", "0176-123 456 78", "212-555-0142",
])
def test_phone_numbers_of_many_countries(number):
    new, count = Surrogates(b"key").replace(f"Call {number}, or not.")
    assert count == 1 and number not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"Call {number}, or not.")
    assert new[5:8] == f"Call {number}"[5:8] or number[0] != "+" and not number.startswith("00")
    assert pc.match_substring_regex(pa.array([number]), HINT)[0].as_py()


def test_one_number_written_with_plus_and_zeros():
    new = [Surrogates(b"key").replace(number)[0] for number in ("+49 30 12345678", "0049 30 12345678")]
    assert new[0].removeprefix("+") == new[1].removeprefix("00")


@pytest.mark.parametrize(("text", "script"), [("Mr. 李雷 left", "CJK"), ("Κος Παπαδόπουλος", "GREEK"), ("Господин Смирнов", "CYRILLIC"), ("Frau Keller", "LATIN")])
def test_names_keep_their_script(text, script):
    new, count = Surrogates(b"key").replace(text)
    old, made = text.split()[1], new.split()[1]
    assert count == 1 and old != made and len(old) == len(made)
    assert all(unicodedata.name(c).startswith(script) for c in made)


@pytest.mark.parametrize("unit", ["a", "A", "7", "Ab", "aB1", "a.", "a@", "Mr ", "Anna ", "AKIA", "+1", "漢"])
def test_long_texts_take_time_in_proportion(unit):
    """A scan that is quadratic in the text would take hours for these."""
    text = unit * (10_000_000 // len(unit)) if unit in ("a", "7") else unit * (500_000 // len(unit))
    began = time.process_time()
    Surrogates(b"key").replace(text)
    assert time.process_time() - began < 60


def test_runs_without_a_key_draw_their_own(spark):
    assert pii.surrogate_key(spark) != pii.surrogate_key(spark)
    spark.conf.set(pii.KEY_CONF, "mine")
    assert pii.surrogate_key(spark) == "mine"
    spark.conf.unset(pii.KEY_CONF)


def test_only_personal_data_changes(make_docs, odd_texts):
    texts = [*odd_texts, "License CC BY 4.0, version 3. In 2024, 1.2.3 of 10,000", PRIVATE]
    docs = make_docs(list(enumerate(texts)))
    got = pii.replace_personal_data(docs, "key")
    assert got.select("row.*").columns == docs.columns
    for r in got.collect():
        private = r.row.doc_id == len(texts) - 1
        assert (r.n_replaced > 0) == private and (r.row.text != texts[r.row.doc_id]) == private
        assert r.row.row == "mine"
    assert pii.replace_personal_data(make_docs([]), "key").count() == 0


def labelled(rng, n, marks):
    """Made-up texts; those with label 1 hold one of ``marks``."""
    rows = []
    for i in range(n):
        words = sentence(rng, rng.randint(30, 90), "abcdefghijklm").split()
        if i % 2:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(marks))
        rows.append((i, " ".join(words), i % 2))
    return rows


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_models_score_unseen_texts(spark, make_docs, odd_texts, kind):
    rng = random.Random(5)
    rows = labelled(rng, 700, ["zapp", "Wurx", "qonk!"])
    docs = make_docs([(i, text) for i, text, _ in rows] + list(enumerate(odd_texts, 1000)))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 500] + [(1000, None)], f"doc_id long, {kind} int")
    if kind == "quality":
        scores = quality_model.score_quality(docs, quality_model.quality_weights(docs, labels))
    else:
        scores = toxicity.score_toxicity(docs, toxicity.toxicity_model(docs, labels))
    got = dict(scores.collect())
    assert len(got) == len(rows) + len(odd_texts) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == y for i, _, y in rows if i >= 500]) > 0.9
    assert got[1000] == got[1001]  # null and empty


def test_gradients_of_the_recurrent_network():
    rng = random.Random(6)
    windows = recurrent.cut_windows(pa.array([sentence(rng, n) for n in (5, 40, 1)] + [None]))
    model = recurrent.Classifier(np.sort(windows.hashes)[::2].copy())
    model.values = {name: value.astype(np.float64) for name, value in model.values.items()}
    inputs = model.inputs(windows)
    logits, kept = model.forward(inputs, windows.words, keep=True)
    error = np.arange(1.0, len(logits) + 1)
    for name, gradient in model.backward(windows, inputs, windows.words, kept, error).items():
        value, at = model.values[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, sides = value[at], []
        for step in (1e-4, -1e-4):
            value[at] = old + step
            sides.append(model.forward(model.inputs(windows), windows.words)[0] @ error)
        value[at] = old
        assert gradient[at] == pytest.approx((sides[0] - sides[1]) / 2e-4, rel=1e-3)


def test_training_reads_the_whole_sample(monkeypatch):
    rng, seen, inputs = random.Random(10), [], recurrent.Classifier.inputs
    texts = [f"{sentence(rng, 3)} " * 2500 for _ in range(8)]
    monkeypatch.setattr(recurrent.Classifier, "inputs", lambda self, windows: seen.append(len(set(windows.text))) or inputs(self, windows))
    recurrent.train(pa.table({"text": texts, "label": [0, 1] * 4}), steps=1)
    assert len(seen) > 1 and sum(seen) == len(texts)


def expected_targets(sizes):
    """Shares by weight; what exceeds three times a source goes to the others."""
    names = sorted((n for n in sizes if n is not None), key=str.encode) + [None] * (None in sizes)
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[n] for n in free)
        full = {n for n in free if weight[n] * unit > 3 * sizes[n]}
        for n in full or free:
            targets[n] = 3.0 * sizes[n] if full else weight[n] * unit
        left -= sum(targets[n] for n in full)
        free -= full or free
    return targets


def test_source_targets(spark):
    sizes = {"a": 10, "B": 500, "é": 90, None: 40, "z": 0, "b": 1000}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(expected_targets(sizes))


def test_mix_reaches_its_targets(make_docs, odd_texts):
    rng = random.Random(7)
    sources = ["a", "b", "c", None]
    rows = [(i, sentence(rng, rng.randint(1, 40)), None, rng.choice(sources)) for i in range(1500)]
    rows += [(i, text, None, "odd") for i, text in enumerate(odd_texts[:6], 2000)]
    docs = make_docs(rows)
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns
    size = {row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows}
    taken, times = collections.Counter(), collections.Counter(r.doc_id for r in mix.collect())
    for doc_id, _, _, source in rows:
        taken[source] += times[doc_id] * size[doc_id]
    total = collections.Counter()
    for doc_id, _, _, source in rows:
        total[source] += size[doc_id]
    for source, target in expected_targets(total).items():
        assert abs(taken[source] - target) <= 25
    assert max(times.values()) <= 3
    assert times == collections.Counter(r.doc_id for r in mixing.mix_documents(docs.repartition(7)).collect())
    assert mixing.mix_documents(make_docs([])).count() == 0


def test_better_documents_are_taken_first(make_docs):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 10), None, "a" if i < 900 else "b") for i in range(1000)]
    draws = mixing.with_draws(make_docs(rows), quality=F.when(F.col("row.doc_id") % 2 == 0, 4.0).otherwise(1.0))
    copies = mixing.with_copies(draws, mixing.mixing_plan(draws.drop("row"), weights=(1, 1))).select("row.doc_id", "copies").collect()
    taken = [sum(r.copies for r in copies if r.doc_id < 900 and r.doc_id % 2 == odd) for odd in (0, 1)]
    assert taken[0] > 1.1 * taken[1]


def test_learned_quality_decides_what_is_taken(spark, make_docs):
    rng = random.Random(13)
    rows = [(i, text, None, "a" if i < 500 else "b") for i, text, _ in labelled(rng, 600, ["zapp", "wurx"])]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    mix = mixing.mix_documents(docs, model=quality_model.quality_weights(docs, labels))
    assert mix.columns == docs.columns
    taken = collections.Counter(r.doc_id % 2 for r in mix.where("source = 'a'").collect())
    assert taken[1] > 2 * taken[0] > 0


def test_held_out_documents(spark, mid_dir):
    """On the sample corpus, predictions for documents that were held out of training are good."""
    labels = corpus_table(spark, mid_dir, "labels")
    docs = corpus_table(spark, mid_dir, "documents")
    found = language.document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = quality_model.quality_scores(spark, mid_dir).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.85
