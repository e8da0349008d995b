"""Planted benchmark questions are found, also with other values; look-alikes are not."""

import random

from zoneflow.llm.decontaminate import _coded, benchmark_leaks

QUESTION = ("On Monday Anna bought 12 apples and 7 pears at the market, then Anna gave 7 pears to her friend Tom, "
            "who walked 3 km home. How many pears did Anna keep after she met Tom on the way?")


def test_leaks(spark, capsys):
    rng = random.Random(8)
    filler = [" ".join(rng.choice(["the", "of", "river", "stone", "light", "green", "walks"]) for _ in range(60)) for _ in range(8)]
    changed = QUESTION.replace("Anna", "Zoe").replace("Tom", "Max").replace("12", "31").replace("7", "9").replace("km", "miles")
    mixed = QUESTION
    for name in ("Eve", "Kim", "Liz"):
        mixed = mixed.replace("Anna", name, 1)
    mixed = mixed.replace("7", "5", 1).replace("Tom", "Bob", 1)
    documents = [
        (1, filler[0]), (2, f"{filler[1]}. {QUESTION} {filler[2]}"), (3, f"{filler[3]}.\n{changed}\n{filler[4]}"),
        (4, f"{filler[5]}. {mixed}"), (5, QUESTION[:70] + filler[6]), (6, None), (7, ""), (None, QUESTION), (2, filler[7]),
        (8, f"{QUESTION} " * 300)]
    items = [(1, QUESTION), (2, "too short"), (3, None), (4, ""), (5, "An entirely different question about seven green boats")]
    found = benchmark_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(2, 1), (3, 1), (8, 1)]
    found.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert benchmark_leaks(documents.limit(0), items).collect() == []
    assert benchmark_leaks(documents, items.limit(0)).collect() == []


def leaks(spark, texts, questions):
    """(document, question) by place in the lists."""
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                            spark.createDataFrame(list(enumerate(questions)), "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_copies_do_not_hide_each_other(spark):
    changed = QUESTION.replace("Anna", "Zoe").replace("Tom", "Max").replace("12", "31").replace("7", "9")
    longer = changed.replace("at the market", "at the old and very busy market")
    apart = QUESTION.replace("home. How", "home. " + "the river walks past green stones " * 50 + "How")
    assert leaks(spark, [f"{QUESTION} {changed}", f"{longer} then {QUESTION} {changed}", apart], [QUESTION]) == [
        (0, 0), (1, 0), (2, 0)]


def test_runs_of_values(spark):
    series = "Which number comes next in the series 1, 1, 2, 3, 5, 8, 13, 21, 34, 55 and why?"
    assert leaks(spark, [f"They asked: {series} Nobody knew."], [series]) == [(0, 0)]


def test_questions_of_values_only(spark):
    title = "Who Wrote The First Book About Rivers And Mountains"
    numbers = "3 9 27 81 243 729 2187"
    texts = ["A Short Walk Through Old Green Hills Near My Town, and then home", "In the table: 1 2 3 4 5 6 7 8 9 10 11 12",
             f"here: {title.lower()}?", f"1 2 3 4 5 {numbers} 1 2 3 4"]
    assert leaks(spark, texts, [title, numbers]) == [(2, 0), (3, 1)]


def test_short_questions_and_scripts_without_spaces(spark):
    questions = ["What is 17 + 25?", "小明有五个苹果，他吃了两个，还剩几个？", "日本の首都はどこですか？"]
    texts = ["Easy: what is 17 + 25? It is 42.", "What is 18 + 25?", "今天的题目是：小明有五个苹果，他吃了两个，还剩几个？请回答。",
             "今天天气很好，我们去公园散步。", "質問です。日本の首都はどこですか？東京です。"]
    assert leaks(spark, texts, questions) == [(0, 0), (2, 1), (4, 2)]


def test_other_case_units_and_numbers(spark):
    """Copies in small letters and capitals, with an unlisted unit, and with numbers of several parts."""
    question = "A tank holds 40 litres and a pump moves 5 litres each minute, so how long does it take to fill 3 such tanks?"
    texts = [question.lower(), question.upper(), question.replace("litres", "gallons").replace("40", "90"),
             question.replace("40", "1,200").replace("5", "3.5"), question.replace("tank", "boat").replace("pump", "horse").replace("fill", "row")]
    assert leaks(spark, [f"Today. {t} Then more." for t in texts], [question]) == [(0, 0), (1, 0), (2, 0), (3, 0)]


def test_gaps_between_words(spark):
    """A point or comma parts words unless it stands between digits; other signs always do."""
    text = "a.b 1.5 2,000 3. 4 5., 6 .7 8.x y,9 10-11 ,12 13.,14 中文 é́t"
    words = _coded(spark.createDataFrame([(1, text)], "doc long, text string"), exact=True).first().words
    assert words == ["a", "b", "1.5", "2,000", "3", "4", "5", "6", "7", "8", "x", "y", "9", "10", "11", "12", "13", "14", "中", "文", "é́t"]
