"""A batch that is replayed after a crash reaches the log's readers once."""

import os

import pytest

from millwright import schema as S
from millwright.sources.log import write_messages
from millwright.sources.tables import read_if_there, stream_table
from millwright.streaming.bridge import bridge_query


def forget_last_commit(checkpoint):
    """As if the job had stopped between writing its batch and recording it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(path := os.path.join(commits, name)):
            os.remove(path)


def rows_taken(spark, log_folder, out, checkpoint):
    """Rows that a checkpointed reader of the log has taken so far."""
    stream = stream_table(spark, log_folder, "message_log", S.LOG_FRAME)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.format("parquet").option("path", out).start().awaitTermination()
    return spark.read.parquet(out).count()


@pytest.mark.parametrize("job", ["write_messages", "bridge"])
def test_replayed_batch_is_read_once(spark, tmp_path, job):
    # Made-up device messages.
    payloads = [('machine/a', bytearray(b'{"machine_id":"M-1"}')), ("machine/b", bytearray(b"broken"))]
    source, log, checkpoint = (str(tmp_path / n) for n in ("source.parquet", "log", "checkpoint"))
    spark.createDataFrame(payloads, "topic string, payload binary").write.parquet(source)

    def run():
        stream = spark.readStream.schema("topic string, payload binary").parquet(source)
        if job == "bridge":
            query = bridge_query(stream, log, str(tmp_path / "rejected"), checkpoint, trigger={"availableNow": True})
        else:
            records = stream.selectExpr("payload AS value")
            query = write_messages(records, log, checkpoint, trigger={"availableNow": True})
        query.awaitTermination()

    run()
    reader = (spark, log, str(tmp_path / "taken"), str(tmp_path / "reader"))
    before = rows_taken(*reader)
    forget_last_commit(checkpoint)
    run()
    assert rows_taken(*reader) == before == (1 if job == "bridge" else 2)


def test_a_missing_table_is_not_an_error_but_others_are(spark, tmp_path):
    assert read_if_there(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|file"):
        read_if_there(spark, str(tmp_path / "broken.parquet"))
