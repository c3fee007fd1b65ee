from tests.llm.samples import save_table, make_table
from tradeloom.llm.__main__ import main


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    jobs = dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert len(jobs) == 10 and jobs.keys() >= {
        "archive_pages",
        "chat_examples",
        "simhash_classes",
    }


def test_conversations_are_written_as_training_examples(
    spark, tmp_path, library_encoding
):
    # Synthetic conversation turns.
    rows = [(1, 1, "assistant", "Hello there"), (1, 0, "user", "Hi")]
    turns = make_table(
        rows, {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "chat_examples",
            "--data",
            save_table(tmp_path, "conversations", turns),
            "--result",
            output_path,
        ]
    )

    (example,) = spark.read.parquet(output_path).collect()
    assert example.formatted == "<s>[INST]Hi[/INST][REPLY]Hello there</s>"
    target_ids = [
        token
        for token, is_target in zip(example.input_ids, example.loss_mask)
        if is_target
    ]
    assert target_ids == library_encoding.encode_ordinary("Hello there")
