import os

import pytest
from scriptorium.session import staged


def test_staged_rows_last_for_one_block(spark):
    with staged(spark.range(3)) as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        assert rows.count() == 3 and os.path.isdir(folder)
    assert not os.path.exists(folder) and os.path.isdir(os.path.dirname(folder))
    with pytest.raises(ZeroDivisionError), staged(spark.range(3)) as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        1 / 0
    assert not os.path.exists(folder)
