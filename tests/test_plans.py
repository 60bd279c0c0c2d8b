"""The physical plans keep the properties the jobs rely on at scale."""

from rillet.plans import messages, telemetry, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(words.word_count_totals(spark, small_dir))
    assert "partial_count" in plan and plan.count("Exchange ") == 1


def test_batch_previews_limit_before_the_shuffle(spark, small_dir):
    lines = _plan(words.batch_preview(spark, small_dir)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    partial = next(i for i, line in enumerate(lines)
                   if "WindowGroupLimit" in line and "Partial" in line)
    assert partial > exchange


def test_sliding_counts_fan_out_after_the_last_shuffle(spark, small_dir):
    lines = _plan(words.sliding_word_count(spark, small_dir)).splitlines()
    fan_out = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert fan_out < next(i for i, line in enumerate(lines) if "Exchange" in line)


def test_scans_read_only_used_columns_and_push_filters(spark, small_dir):
    plan = _plan(messages.queue_console(spark, small_dir))
    assert "PushedFilters: [IsNotNull(queue), EqualTo(queue,lift.events)]" in plan
    plan = _plan(words.word_count_totals(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(telemetry.parse_telemetry(spark, small_dir))
    assert "EqualTo(topic,telemetry)" in plan and "key" not in plan.split("ReadSchema")[1][:200]


def test_feeder_connections_are_scanned_once(spark, small_dir):
    plan = _plan(words.union_streams(spark, small_dir))
    assert plan.count("FileScan parquet") == 1 and "In(source" in plan


def test_topic_prefix_reaches_the_scan(spark, small_dir):
    plan = _plan(messages.mqtt_topic_console(spark, small_dir))
    assert "StringStartsWith(topic,site/)" in plan
