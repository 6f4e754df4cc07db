"""Quality scores, tokeniser rules and benchmark passages."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from tessera.llm import decontaminate, fertility
from tessera.llm.quality_model import score_quality, train_quality_model
from tests.llm.texts import ODD_TEXTS, SCHEMA, documents, lower, prose, words

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def junk(seed: int) -> str:
    """Prose spoilt by signs, repeats or capitals, made up for these tests."""
    text = prose(seed, 80)
    return [re.sub(r"(\w) ", r"\1$$$ ", text), " ".join(w for w in text.split()[:8] for _ in range(12)), text.upper().replace(" ", "!! ")][seed % 3]


def test_classifier_recognises_texts_it_has_not_seen(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i, 80) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(7, None), (9999, 1)], "doc_id long, quality int")
    scores = score_quality(docs, train_quality_model(docs, labels)).select("row.doc_id", "score").collect()
    right = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scores if r.doc_id >= 300]
    assert len(right) == 100 and sum(right) >= 95


def test_scores_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, [*ODD_TEXTS, "x" * 2_000_000, prose(1, 50)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = score_quality(docs, train_quality_model(docs, none))
    assert scored.select("row.*").columns == docs.columns
    assert [r.score for r in scored.collect()] == [0.5] * 12
    assert score_quality(spark.createDataFrame([], SCHEMA), train_quality_model(docs, none)).collect() == []


def test_base_measures_equal_a_plain_count(spark):
    block = prose(5, 60)
    texts = [*ODD_TEXTS, block, f"{block}\n{block}", "a b c d e f g h a b c d e f g h i", f"x\nx\n \n\nx # $ & |\n{prose(2, 90)}", "rest " * 50]
    docs = documents(spark, texts).withColumnRenamed("row", "lang")
    found = {r.doc_id: r for r in fertility.judge_fertility(docs, PIECES).collect()}
    for i, text in enumerate(texts):
        got, row = words(text), found[i]
        lines = [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(tuple(got[k : k + 8]) for k in range(len(got) - 7))
        repeated = {k + j for k in range(len(got) - 7) if windows[tuple(got[k : k + 8])] > 1 for j in range(8)}
        expected = (len(got), sum(map(len, got)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(got) < 20 or 100 * len(repeated) > 30 * len(got))
        assert not (row.base_failed and row.kept)


def test_bands_reject_noise_and_keep_prose(spark):
    rows = [(i, prose(i, 200), "xx") for i in range(120)]
    rows += [(1000 + i, re.sub(r"\w ", "%~ ", prose(i, 200)), "xx") for i in range(6)] + [(2000, prose(7, 200), None)]
    found = fertility.judge_fertility(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECES).collect()
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] for i in (*range(120), 2000)) and not any(kept[1000 + i] for i in range(6))


def test_verdicts_do_not_depend_on_other_texts(spark):
    def verdicts(rows):
        found = fertility.judge_fertility(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECES).collect()
        return {r.doc_id: r.kept for r in found}

    noise = [re.sub(r"(\w) ", r"\1$$$ ", prose(i, 200)) for i in range(4)]  # made up for this test
    rows = [(i, prose(i, 200), "xx") for i in range(40)] + [(100 + i, text, "xx") for i, text in enumerate(noise)]
    copies = [(1000 + i, noise[0], "xx") for i in range(300)]
    alone, crowded = verdicts(rows[38:42]), verdicts(rows + copies)
    assert alone == {38: True, 39: True, 100: False, 101: False}
    assert all(crowded[i] for i in range(40)) and not any(kept for i, kept in crowded.items() if i >= 100)


def test_single_texts_of_a_language_or_length_are_judged(spark):
    noise = [re.sub(r"(\w) ", r"\1### ", prose(i, n)) for i, n in enumerate((60, 300, 6000))]  # made up for this test
    rows = [(i, text, lang) for i, (text, lang) in enumerate(zip(noise, ("en", "xx", None)))] + [(9, prose(1, 6000), "yy")]
    found = fertility.judge_fertility(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECES).collect()
    assert {r.doc_id: r.kept for r in found if not r.base_failed} == {0: False, 1: False, 2: False, 9: True}


def test_clean_texts_of_many_scripts_are_kept(spark):
    texts = {
        "en-GB": "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit of brotherhood.",
        "vi": "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền lợi. Mọi con người đều được tạo hoá ban cho lý trí",
        "ru": "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
        None: "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء في كل مكان وزمان",
    }
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(texts.items())], "doc_id long, text string, lang string")
    assert [r.kept for r in fertility.judge_fertility(docs, PIECES).collect()] == [True] * 4


def copied(texts: list[str | None], items: list[tuple[str | None, str | None]]) -> list[tuple[int, int, str]]:
    """Words, copied words and items for each text, by looking at every window of every item."""

    def split(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    out = []
    for text in texts:
        got, hit, names = split(text), set(), set()
        for name, item in items:
            wanted = split(item)
            for k in range(max(1, len(wanted) - 9)) if wanted else ():
                window = wanted[k : k + 10]
                for at in range(len(got) - len(window) + 1):
                    if got[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name or "")
        out.append((len(got), len(hit), ",".join(sorted(names))))
    return out


@pytest.mark.parametrize("block_windows", [1_000_000, 25])
def test_passages_equal_a_plain_search(spark, block_windows):
    items = [("7", prose(1, 30)), ("12", "Only FIVE words, in here"), ("3", None), ("4", " .,; "), ("5", prose(1, 30)), ("8", prose(6, 12)), (None, prose(6, 12))]
    part = " ".join(prose(1, 30).split()[4:19])
    texts = [*ODD_TEXTS, prose(9, 100), f"Before! {part} after.", f"{part}; {prose(6, 12).upper()} only five words in here", "only five words in", part[:40], part]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_passages(documents(spark, texts), table, block_windows=block_windows)
    rows = sorted(found.select("row.doc_id", "n_words", "hits", "items").collect())
    assert [(r.n_words, sum(h.stop - h.first for h in r.hits), ",".join(r["items"])) for r in rows] == copied(texts, items)


def test_passages_are_cut_and_copies_dropped(spark):
    item = prose(1, 25)
    texts = [None, "", f"Éa {prose(3, 40)} – {item} – {prose(4, 40)} çe", item, prose(5, 60)]
    table = spark.createDataFrame([(1, item)], "item_id int, text string")
    docs = documents(spark, texts)
    kept = decontaminate.remove_passages(docs, table)
    assert kept.columns == docs.columns
    cut = f"Éa {prose(3, 40)} – {'.' * item.endswith('.')} – {prose(4, 40)} çe"
    assert {r.doc_id: r.text for r in kept.collect()} == {0: None, 1: "", 2: cut, 4: texts[4]}
    assert decontaminate.remove_passages(docs, table.limit(0)).count() == 5
    assert decontaminate.remove_passages(docs.limit(0), table).count() == 0
