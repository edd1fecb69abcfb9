from pathlib import Path

import pandas as pd
import pytest

from tillroll.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_result_table_and_shard_files(spark, small_dir, output):
    main(["training_shards", f"--data={small_dir}", f"--output={output}"])
    sequence_count = len(pd.read_parquet(f"{output}/result"))
    assert (
        Path(output, "shard-00000000.bin").stat().st_size
        == sequence_count * 2_048 * 2
        > 0
    )
