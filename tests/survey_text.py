"""Made-up survey CSV text for dialect tests."""

from __future__ import annotations

from strata.schema import SURVEY_COLUMNS


def golden_csv(measure: str = "") -> str:
    rows = [
        f"2020,,Ohio,,,{measure},,,,,20,,,,,,100,Male,,18 to 24 Years,,,,,,,,,,,",
        "2020,,Ohio,,,,,,,,10,,,,,,300,Female,,All Ages,,,,,,,,,,,",
        "2020,,Utah,,,,,,,, 8.5 ,,,,,,200,Overall,,All Ages,,,,,,,,,,,",
        "2020,,Utah,,,,,,,,,,,,,,500,Male,,18 to 24 Years,,,,,,,,,,,",
        "2020,,Guam,,,,,,,,30,,,,,,50, Female ,,18 to 24 Years,,,,,,,,,,,",
        "2020,,Guam,,,,,,,,40,,,,,,n/a,Overall,,65 Years and Older,,,,,,,,,,,",
        "2020,,Guam,,,,,,,,1e1,,,,,,150,male,,25 to 44 Years,,,,,,,,,,,",
        "2020,,Ohio,,,,,,,,20,,,,,,100,Male,,18 to 24 Years,,,,,,,,,,,",
    ]
    return "\n".join([",".join(SURVEY_COLUMNS), *rows]) + "\n"
