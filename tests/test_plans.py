"""Physical plans: partial aggregation, no Python in the count path, pruned scans."""
from tallybus.plans import words as P


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_plan(spark, sf001):
    text = plan(P.word_counts(spark, sf001))
    assert "partial_count" in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "ReadSchema: struct<seq:bigint,value:string>" in P.word_counts(spark, sf001)._jdf.queryExecution().simpleString()
    # The text is split once per record, not once per use of the token array.
    assert P.word_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_top_words_has_no_global_sort(spark, sf001):
    text = plan(P.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


def test_as_of_filter_reaches_the_scan(spark, sf001):
    text = P.top_words_as_of(spark, sf001)._jdf.queryExecution().simpleString()
    assert "PushedFilters: [IsNotNull(appended_at), LessThanOrEqual(appended_at" in text


def test_top_words_per_key_limits_before_the_shuffle(spark, sf001):
    text = plan(P.top_words_per_key(spark, sf001))
    lines = text.splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    final = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line)
    # The tree prints top-down: the final limit sits above the key shuffle, the partial one below it.
    assert final < partial
    assert any("Exchange hashpartitioning(key" in line for line in lines[final:partial])


def test_running_counts_shuffle_texts_not_words(spark, sf001):
    lines = plan(P.running_word_counts(spark, sf001)).splitlines()
    numbering = next(i for i, line in enumerate(lines) if "Window" in line)
    split = next(i for i, line in enumerate(lines) if "Generate" in line)
    # The tree prints top-down: nothing moves between splitting the texts and numbering their words.
    assert numbering < split
    assert not any("Exchange" in line for line in lines[numbering:split])
