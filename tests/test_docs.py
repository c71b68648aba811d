from pathlib import Path

from phrasewatch.plans.catalog import PLANS


def test_plan_docs_match_docstrings():
    plans_markdown = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )

    entries = [
        f"| `{name}` | {' '.join(plan.__doc__.split())} |"
        for name, plan in PLANS.items()
    ]
    assert [entry for entry in entries if entry not in plans_markdown] == []
