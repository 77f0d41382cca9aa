import pandas as pd
import pytest

from blocktime.llm.__main__ import main
from blocktime.llm.jobs import JOBS


def test_job_writes_output(spark, small_source, tmp_path):
    main(["token_length_histogram", small_source, str(tmp_path / "lengths")])
    docs_pdf = pd.read_parquet(f"{small_source}/documents.parquet")
    assert pd.read_parquet(tmp_path / "lengths").n_docs.sum() == len(docs_pdf)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(job.__name__ in help_words for job in JOBS)
