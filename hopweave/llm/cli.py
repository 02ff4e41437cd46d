"""Command-line interface for the corpus jobs."""

import argparse

from hopweave import cli
from hopweave.llm import jobs

JOBS = (
    jobs.extract_page_texts,
    jobs.score_toxicity,
    jobs.identify_languages,
    jobs.report_personal_data,
    jobs.filter_page_urls,
    jobs.group_near_duplicates,
    jobs.remove_repeated_lines,
    jobs.report_benchmark_leaks,
    jobs.audit_source_divergence,
    jobs.mix_sources,
    jobs.write_token_ids,
    jobs.search_embeddings,
    jobs.whiten_embeddings,
)


def build_parser() -> argparse.ArgumentParser:
    description = "Turn a raw text corpus into training data for language models."
    return cli.build_job_parser(
        {job.__name__: job for job in JOBS}, "hopweave.llm", description
    )
