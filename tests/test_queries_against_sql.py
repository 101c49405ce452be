"""Compare the rows and column types of every query expressible in SQL against DuckDB."""

import pytest

from distillframe.queries import (
    calls,
    calls_sql,
    ingest,
    ingest_sql,
    prompting,
    prompting_sql,
    scores,
    scores_sql,
    students,
    students_sql,
    teacher,
    teacher_sql,
    training_data,
    training_data_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingest.json_corpus_validate: ingest_sql.CORPUS_FILE_STATUSES,
    ingest.inference_request_scan: ingest_sql.REQUEST_STATUSES,
    ingest.pairs_csv_sink: ingest_sql.PAIRS_READ_BACK,
    ingest.pairs_csv_validate: ingest_sql.PAIR_FILE_STATUSES,
    ingest.pairs_csv_scan: ingest_sql.PAIR_FILE_RECORDS,
    prompting.token_count: prompting_sql.TOKEN_COUNTS,
    prompting.token_length_filter: prompting_sql.REPORTS_WITHIN_LIMIT,
    prompting.skipped_documents: prompting_sql.REPORTS_OVER_LIMIT,
    prompting.subword_token_count: prompting_sql.SUBWORD_COUNTS,
    prompting.prompt_render: prompting_sql.RENDERED_TEMPLATES,
    prompting.chat_messages: prompting_sql.MESSAGE_LISTS,
    prompting.chat_template_render: prompting_sql.RENDERED_CONVERSATIONS,
    prompting.generation_budget: prompting_sql.GENERATION_BUDGETS,
    prompting.length_limit_sweep: prompting_sql.OUTCOMES_BY_LIMIT,
    prompting.template_budget_compare: prompting_sql.TEMPLATE_BUDGETS,
    teacher.summarize_corpus: teacher_sql.CORPUS_PAIRS,
    teacher.batch_generate: teacher_sql.GENERATED_TEXTS,
    teacher.generate_error_policy: teacher_sql.ANSWERS_AND_ERRORS,
    teacher.summarize_resume: teacher_sql.REPORT_SUMMARIES,
    teacher.summarize_merge_updates: teacher_sql.CURRENT_SUMMARIES,
    calls.completion_extract: calls_sql.COMPLETIONS,
    calls.nonempty_pairs: calls_sql.LOGGED_PAIRS,
    calls.pending_documents: calls_sql.PENDING_DOCUMENTS,
    calls.run_report: calls_sql.OUTCOMES_BY_COMMITTEE,
    calls.format_rates_by_model: calls_sql.DAILY_FORMAT_RATES,
    calls.teacher_student_compare: calls_sql.ANSWER_OVERLAPS,
    training_data.sft_text: training_data_sql.TRAINING_TEXTS,
    training_data.dataset_preview: training_data_sql.FOURTH_TEXT,
    training_data.strip_prompt_echo: training_data_sql.REPAIRED_PAIRS,
    training_data.summary_format_check: training_data_sql.FORMAT_FLAGS,
    training_data.truncation_report: training_data_sql.TRUNCATION_BY_COMMITTEE,
    training_data.train_test_split: training_data_sql.SPLIT_PAIRS,
    training_data.vocab_build: training_data_sql.VOCABULARY,
    training_data.vocab_encode: training_data_sql.DERIVED_IDS,
    training_data.tokenize_truncate: training_data_sql.TRUNCATED_IDS,
    training_data.token_decode: training_data_sql.DECODED_TEXTS,
    training_data.epoch_batches: training_data_sql.BATCH_PLAN,
    training_data.pad_and_label: training_data_sql.PADDED_BATCHES,
    training_data.padding_overhead: training_data_sql.PADDING_BY_BATCH_SIZE,
    training_data.training_shards_export: training_data_sql.EXPORTED_PAIRS,
    students.student_fit: students_sql.PAIR_PROBABILITIES,
    students.eval_loss_by_pair: students_sql.LOSSES_BY_PAIR,
    students.train_student: students_sql.LOSSES_BY_STEP,
    students.student_update: students_sql.MERGED_COUNTS,
    students.train_resume: students_sql.TWO_EPOCH_COUNTS,
    students.student_decode_greedy: students_sql.GREEDY_ANSWERS,
    students.infer_requests: students_sql.ANSWERED_REQUESTS,
    students.distill_end_to_end: students_sql.JOB_METRICS,
    scores.next_token_topk_topp: scores_sql.PRUNED_DISTRIBUTIONS,
    scores.sampling_settings_sweep: scores_sql.CANDIDATES_BY_SETTING,
    scores.eval_loss: scores_sql.CHECKPOINT_LOSSES,
    scores.best_checkpoint: scores_sql.IMPROVING_EVALUATIONS,
    scores.final_versus_best_model: scores_sql.LAST_AND_BEST_EVALUATIONS,
    scores.training_curve: scores_sql.LOSS_CURVES,
}

QUERIES_REQUIRING_CORPUS = {
    ingest.json_corpus_validate,
    teacher.summarize_corpus,
    students.distill_end_to_end,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_reference_sql(spark, any_tables, query):
    assert_matches_sql(query(spark, any_tables), SQL_BY_QUERY[query], any_tables)


@parametrize_queries
def test_query_on_empty_tables(spark, empty_tables, query):
    if query in QUERIES_REQUIRING_CORPUS:
        with pytest.raises(FileNotFoundError, match=r"data/raw/\*\.json"):
            query(spark, empty_tables)
    else:
        assert_matches_sql(
            query(spark, empty_tables), SQL_BY_QUERY[query], empty_tables
        )
