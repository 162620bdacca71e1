import pytest
from pyspark.errors import AnalysisException

from emberwatch.llm import __main__ as command_line
from emberwatch.llm.tables import SCHEMAS
from tests.llm.corpus import create_df


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit, match="0"):
        command_line.main(["--help"])
    assert set(command_line.COMMANDS) <= set(capsys.readouterr().out.split())


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    # Synthetic test conversation.
    turns = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    create_df(spark, turns, SCHEMAS["conversations"]).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    args = ["format-chats", "--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    command_line.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        command_line.main(args)
    (row,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert row.formatted == "<s>user<|text|>Hi</s><s>assistant<|text|>Hello</s>"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Hello"]
