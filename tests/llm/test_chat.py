# All conversations in this file are synthetic test data.
import hashlib
import random
from itertools import compress

from pricelake.llm.chat import (
    END,
    SEPARATOR,
    START,
    digest_formatted,
    format_conversations,
    parse_turns,
)
from tests.llm.corpora import plain_tokenizer, generate_text, with_conflicting_columns

COLUMNS = "conv_id long, turn long, role string, text string"
END_OF_TEXT_ID, START_ID = 50256, 50257


def reference_digest(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def digests(formatted_df) -> dict:
    return {
        row.conv_id: tuple(row[1:5]) for row in digest_formatted(formatted_df).collect()
    }


def test_formats_conversation_and_builds_loss_mask(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "\n Hello  "), (1, 0, "user", "Hi")], COLUMNS
    )
    tokenizer = plain_tokenizer()
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    for train_on_end, loss_text in [
        (False, "\n Hello  "),
        (True, "\n Hello  <|im_end|>"),
    ]:
        (row,) = format_conversations(turns_df, train_on_end=train_on_end).collect()
        assert row.formatted == (
            "<|im_start|>user<|im_sep|>Hi<|im_end|>\n<|im_start|>assistant<|im_sep|>\n Hello  <|im_end|>\n"
        )
        assert row.input_ids == tokenizer.encode(row.formatted).ids
        assert (
            tokenizer.decode(
                list(compress(row.input_ids, row.loss_mask)), skip_special_tokens=False
            )
            == loss_text
        )


def test_content_round_trips_without_special_token_injection(spark):
    rng = random.Random(1)
    fragments = [
        START,
        SEPARATOR,
        END,
        "<|endoftext|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        " ",
        "é",
        "𝔘",
        "\x00",
        "assistant",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows[::-1], COLUMNS))
    for row in formatted_df.collect():
        assert parse_turns(row.formatted) == conversations[row.conv_id]
        assert [
            token - START_ID for token in row.input_ids if token >= END_OF_TEXT_ID
        ] == [0, 1, 2] * 5
    assert digests(formatted_df) == {
        conv_id: reference_digest(turns) for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_long_text_and_conflicting_columns(spark):
    long_text = generate_text(50_000, 1)
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, None, "nobody"),
        (1, 2, "assistant", None),
        (None, 0, "assistant", long_text),
        (None, 1, "user", ""),
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, COLUMNS))
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "nobody"),
        ("assistant", ""),
        ("assistant", "last"),
    ]
    expected = {
        1: reference_digest(expected_turns),
        None: reference_digest([("assistant", long_text), ("user", "")]),
    }
    assert digests(format_conversations(turns_df)) == expected
    assert digests(format_conversations(turns_df, turns_per_part=1)) == expected
    assert digests(format_conversations(turns_df.limit(0))) == {}


def test_concatenated_parts_match_unsplit_conversation(spark):
    rows = [
        (1, 1000 * turn, ("user", "assistant")[turn % 2], generate_text(4, turn))
        for turn in range(250)
    ]
    turns_df = spark.createDataFrame([*rows, (2, 0, "user", "short")], COLUMNS)
    (unsplit,) = format_conversations(turns_df).filter("conv_id = 1").collect()
    parts = (
        format_conversations(turns_df, turns_per_part=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.conv_id, row.part) for row in parts] == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
    ]
    for column in ("formatted", "input_ids", "loss_mask"):
        assert [item for row in parts[:3] for item in row[column]] == list(
            unsplit[column]
        )
