"""Command-line interface for the corpus plans: ``python -m porchlight.llm --data DIR --output DIR <plan>``."""

import argparse
from collections.abc import Sequence

from porchlight.llm import plans
from porchlight.session import build_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.archived_pages,
        plans.page_articles,
        plans.toxicity_scores,
        plans.document_languages,
        plans.language_model_scores,
        plans.exact_duplicates,
        plans.near_duplicates,
        plans.document_fingerprints,
        plans.piece_segmentations,
        plans.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one plan and write its result as Parquet."""
    plan_help = "\n".join(f"{name:24}{plan.__doc__}" for name, plan in PLANS.items())
    parser = argparse.ArgumentParser(
        __package__,
        epilog=plan_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and pages as <name>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of the plans below"
    )
    args = parser.parse_args(argv)
    PLANS[args.plan](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
