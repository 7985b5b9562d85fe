from contextlib import nullcontext
from unittest.mock import patch

from castline.llm import __main__ as command_line
from tests.llm.support import DOCUMENTS_SCHEMA, write_table


def test_jobs_write_output_tables(spark, tmp_path):
    write_table(tmp_path, "documents", [(1, "one"), (2, "two words")], DOCUMENTS_SCHEMA)
    # Synthetic test conversation.
    write_table(
        tmp_path,
        "conversations",
        [(1, 0, "user", "Hi")],
        "conv_id long, turn long, role string, text string",
    )
    with patch.object(command_line, "build_session", return_value=nullcontext(spark)):
        for job in ("training_sequences", "formatted_conversations"):
            command_line.main(
                [job, "--data", str(tmp_path), "--output", f"{tmp_path}/{job}"]
            )
    (sequence,) = spark.read.parquet(f"{tmp_path}/training_sequences").collect()
    assert (sequence.doc_ids, sequence.lengths, len(sequence.ids)) == (
        [2, 1],
        [3, 2],
        4 * 5,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/formatted_conversations").first().formatted
        == "[INST]user[/INST]Hi</s>"
    )
