import sys
from dataclasses import dataclass, replace
from types import SimpleNamespace
from unittest.mock import MagicMock, patch

import pytest

from porchlight.columns import FEED, TAGS
from porchlight.jobs.answers import AnswerBook, backfill_answers
from porchlight.models.answerers import HostedChatClient
from porchlight.models.encoders import SentenceEncoder, with_embeddings
from porchlight.plans.tables import table_overwrite
from porchlight.sources.batches import CompactingDataset
from tests.builders import (
    DOORMAN_FLAG,
    RecordingClient,
    april,
    make_df,
    make_history_df,
    make_version,
)
from tests.helpers import column

DOORMAN_FEATURES = ["24/7 Doorman"]


def tags_by_event(tagged_df):
    return dict(tagged_df.select("event_id", TAGS).collect())


@pytest.mark.parametrize("plan", [table_overwrite])
def test_plans_preserve_empty_feed_name(spark, data_dir, tmp_path, plan):
    versions = [
        make_version(1, "A", feed=""),
        make_version(2, "B", feed=None),
        make_version(3, "C", feed="0042"),
    ]
    make_history_df(spark, versions).coalesce(1).write.parquet(
        f"{tmp_path}/listing_versions.parquet"
    )
    spark.read.parquet(f"{data_dir}/flag_configs.parquet").write.parquet(
        f"{tmp_path}/flag_configs.parquet"
    )
    assert column(plan(spark, str(tmp_path)), FEED) == ["", "0042"]


def test_prompt_batch_size_is_bounded_regardless_of_batch_count(spark, tmp_path):
    answer_store = AnswerBook(spark, str(tmp_path), portion_size=40)
    interrupt_add = patch.object(CompactingDataset, "add", side_effect=InterruptedError)
    with interrupt_add as mock_add, pytest.raises(InterruptedError):
        answer_store.answer(
            spark.range(8000, numPartitions=1).selectExpr(
                "CAST(id AS string) AS prompt"
            )
        )
    assert mock_add.call_args.args[0].count() < 60


def test_each_prompt_is_sent_once_across_batches_and_runs(spark, tmp_path):
    client = RecordingClient(tmp_path)
    prompts = [f"microwave {i}" for i in range(7)]
    for run_prompts in prompts[:5] * 3, prompts:
        answer_store = AnswerBook(
            spark, str(tmp_path / "book"), client.model(), portion_size=2
        )
        answers_df = answer_store.answer(
            make_df(spark, "prompt string", [(prompt,) for prompt in run_prompts])
        )
        assert column(answers_df, "reply") == ["True"] * len(run_prompts)
    assert client.calls() == prompts


def test_backfill_reuses_logged_answers(spark, tmp_path):
    listings_df = make_history_df(
        spark,
        [
            make_version(1, "A", security=["Gate"]),
            make_version(2, "B", security=DOORMAN_FEATURES),
        ],
    )
    # Synthetic call log: listing 1 has a successful call followed by a timeout; listing 2 has only failed calls.
    call_log = [
        (1, 1, 200, "True"),
        (2, 1, None, None),
        (3, 2, 500, "False"),
        (3, 2, 500, "False"),
    ]
    schema = "reply_id long, event_id long, http_status int, reply string, flag string, replied_at timestamp_ntz"
    replies_df = make_df(
        spark, schema, [(*call, DOORMAN_FLAG.name, april(1)) for call in call_log]
    )
    client = RecordingClient(tmp_path)
    for _ in range(2):
        answers_df = backfill_answers(
            listings_df,
            [DOORMAN_FLAG],
            replies_df,
            AnswerBook(spark, str(tmp_path / "book"), client.model()),
        )
        assert sorted(answers_df.drop("flag").collect()) == [
            (1, "log", True, 1),
            (2, "model", True, 1),
        ]
    assert client.calls() == ["Is there a doorman? 24/7 Doorman"]


def test_embedding_dimension_mismatch_fails_the_job(spark):
    @dataclass
    class LengthEncoder:
        dimensions: int
        name = "length"

        def load(self):
            return lambda texts: [[len(text), 1] for text in texts]

    texts_df = make_df(spark, "text string", [("abc",), ("abc",)])
    assert column(with_embeddings(texts_df, "text", LengthEncoder(2)), "embedding") == [
        [3, 1],
        [3, 1],
    ]
    with pytest.raises(Exception, match="must return 384 values"):
        with_embeddings(texts_df, "text", LengthEncoder(384))


def test_hosted_client_sends_one_user_message(monkeypatch):
    # Mock the openai package with a synthetic chat completion.
    mock_openai = MagicMock()
    mock_create = mock_openai.OpenAI().chat.completions.create
    mock_create.return_value.choices = [
        SimpleNamespace(message=SimpleNamespace(content="True."))
    ]
    monkeypatch.setitem(sys.modules, "openai", mock_openai)
    assert HostedChatClient("some-model").complete("Doorman?", 300) == "True."
    message = {"role": "user", "content": "Doorman?"}
    mock_create.assert_called_once_with(
        model="some-model", messages=[message], max_tokens=300
    )


def test_sentence_model_is_loaded_once_and_does_not_truncate_long_texts(monkeypatch):
    # The mock model truncates its input to four tokens and returns token counts as the embedding.
    mock_package = MagicMock()
    model = mock_package.SentenceTransformer.return_value
    model.max_seq_length = 6
    model.tokenizer = SimpleNamespace(
        tokenize=str.split, num_special_tokens_to_add=lambda: 2
    )
    model.encode.side_effect = lambda texts, **_: [
        [text.split()[:4].count(word) for word in "az"] for text in texts
    ]
    monkeypatch.setitem(sys.modules, "sentence_transformers", mock_package)
    encode = SentenceEncoder("some-model").load()
    assert [vector.tolist() for vector in encode(["a z", "a a a a a a z", ""])] == [
        [1, 1],
        [3, 0.5],
        [0, 0],
    ]
    encode(["c"])
    mock_package.SentenceTransformer.assert_called_once_with("some-model")
    model.encode.assert_called_with(["c"], batch_size=32, show_progress_bar=False)
