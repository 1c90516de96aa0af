"""Tests for training pair validation, fine-tuning text formatting and token counts."""

from tokenizers import Tokenizer, models, pre_tokenizers

from reviewloom.functions.chat import END_OF_TURN, MARKERS, TUNING_PROMPT
from reviewloom.operators.tokens import (
    read_tokenizer,
    with_prompt_budget,
    with_token_counts,
)
from reviewloom.operators.training import (
    validate_pairs,
    get_rejected_pairs,
    build_training_pairs,
    build_user_prompts,
)
from reviewloom.plans.batch_training import write_training_batches
from reviewloom.queries.training import token_lengths, training_batches, training_gate
from tests.builders import collect_multiset, make_df, pair, stored_pairs


def test_verdict_reports_first_failed_check(spark):
    expected = {
        (None, "x" * 30): "empty",
        ("Short", "你好"): "empty",
        (" 123456789 ", "x"): "short_instruction",
        ("1234567890", "é" + "x" * 29): "short_output",
        ("1234567890", "x" * 30 + " None—skin"): "none_skin",
        ("1234567890", "x" * 30 + " Noneskin"): "none_skin",
        ("1234567890", "x" * 20 + " none skin"): "kept",
    }
    pairs_df = stored_pairs(spark, [pair(instruction=q, output=a) for q, a in expected])
    assert {
        (r.instruction, r.output): r.verdict for r in validate_pairs(pairs_df).collect()
    } == expected
    assert (
        build_training_pairs(pairs_df).count(),
        get_rejected_pairs(pairs_df).count(),
    ) == (1, 6)


def test_training_text_preserves_question_and_normalizes_answer(spark):
    raw_pair = pair(
        instruction="\xa0Is  crème good?\n", output="Crème\n\n" + "x" * 30, text="old"
    )
    text = build_training_pairs(stored_pairs(spark, [raw_pair])).first().text
    for turn in (TUNING_PROMPT, "Is  crème good?", "Crme " + "x" * 30):
        assert f"\n{turn}{END_OF_TURN}" in text


def test_token_counts_ignore_tokenizer_truncation(spark, tmp_path):
    word_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    word_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    word_tokenizer.enable_truncation(3)
    word_tokenizer.save(str(tmp_path / "tokenizer.json"))
    expected = {
        None: (0, False, 0),
        f"one two{END_OF_TURN}": (3, False, 0),
        "word " * 512: (512, False, 0),
        "word " * 5_000: (5_000, True, 4_488),
    }
    texts_df = make_df(spark, zip(expected), "text string")
    actual_rows = with_token_counts(
        texts_df, str(tmp_path / "tokenizer.json")
    ).collect()
    assert {row.text: row[1:] for row in actual_rows} == expected


def test_every_training_text_gets_a_token_count(spark, awkward_data):
    key_columns = ("folder", "file_name", "row_no")
    token_counts_df = token_lengths(spark, awkward_data).where("tokens > 50")
    valid_df = training_gate(spark, awkward_data).where("verdict = 'kept'")
    assert collect_multiset(token_counts_df, *key_columns) == collect_multiset(
        valid_df, *key_columns
    )


def test_long_prompt_truncates_header_before_question(spark):
    # Each key is the number of single-token words in a synthetic turn. The template adds 61 tokens.
    expected = {
        0: (61, 0, "fits"),
        51: (112, 0, "fits"),
        52: (113, 1, "header_cut"),
        58: (119, 7, "header_cut"),
        59: (120, 8, "question_cut"),
    }
    turns = [(word_count, None, "user", " a" * word_count) for word_count in expected]
    turns.append((-1, 1, "user", END_OF_TURN + " a" * 58))
    prompts_df = build_user_prompts(
        make_df(spark, turns, "conv_id long, turn long, role string, text string")
    )
    actual = {row.conv_id: row[3:] for row in with_prompt_budget(prompts_df).collect()}
    assert actual == expected | {-1: expected[59]}


def test_epoch_contains_each_valid_train_pair_once_in_padded_batches(spark, tmp_path):
    rows = [pair(n, output="Fine. " * (6 + n % 9)) for n in range(1, 1_001)]
    rows += [pair(1, file_name="b.parquet", output="Long. " * 999)]
    pairs_df = stored_pairs(
        spark, [*rows, pair(2_000, output=""), pair(1, folder="val")]
    )
    written_rows = (
        write_training_batches(pairs_df, str(tmp_path / "one"))
        .orderBy("position")
        .collect()
    )
    rerun_df = write_training_batches(pairs_df.repartition(7), str(tmp_path / "two"))
    assert rerun_df.orderBy("position").collect() == written_rows

    batch_assignments = [
        (row.position, row.batch_no, row.step_no) for row in written_rows
    ]
    assert batch_assignments == [(n, n // 4, n // 16) for n in range(len(rows))]
    batch_by_key = {(row.file_name, row.row_no): row.batch_no for row in written_rows}
    assert (
        sum(
            batch_by_key.get((file, n - 1)) == batch_no
            for (file, n), batch_no in batch_by_key.items()
        )
        < 20
    )

    tokenizer = Tokenizer.from_str(read_tokenizer(None))
    tokenizer.add_special_tokens(list(MARKERS))
    train_rows = build_training_pairs(pairs_df).where("folder = 'train'").collect()
    text_by_key = {(row.file_name, row.row_no): row.text for row in train_rows}
    token_ids = [
        tokenizer.encode(text_by_key[row.file_name, row.row_no]).ids[:512]
        for row in written_rows
    ]
    for n, row in enumerate(written_rows):
        assert row.padding == max(map(len, token_ids[n - n % 4 :][:4])) - len(
            token_ids[n]
        )
        assert row.input_ids == token_ids[n] + [50_260] * row.padding
        assert row.attention_mask == [1] * len(token_ids[n]) + [0] * row.padding


def test_empty_input_produces_no_batches(spark, empty_data):
    assert training_batches(spark, empty_data).collect() == []
