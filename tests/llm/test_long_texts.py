"""Very long texts go through the language model in bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from pumpline.llm import language


def _model():
    rng = np.random.default_rng(2)
    tables = [rng.normal(0, 0.1, (w, 256, language.FILTERS)).astype(np.float32) for w in language.WIDTHS]
    filters = language.FILTERS * len(tables)
    return language.LanguageModel(["a", "b"], tables, np.zeros(filters, np.float32), rng.normal(0, 1, (filters, 2)).astype(np.float32), np.zeros(2, np.float32))


def test_windows_cover_each_whole_text():
    texts = [None, "", "Ab-c", "x" * 256, "Wort " * 200]
    windows = language.TextWindows(pa.array(texts))
    assert windows.row.tolist() == [2, 3, 4, 4, 4, 4]
    cut = [w.tobytes().decode() for w in windows[:]]
    assert cut[0] == "ab c".ljust(256) and cut[1] == "x" * 256
    whole = "wort " * 200
    assert cut[2:] == [whole[:256], whole[256:512], whole[512:768], whole[-256:]]


def test_groups_of_windows_add_up_to_the_whole_text():
    model = _model()
    windows = language.TextWindows(pa.array(["some words of a text " * 30_000, "short"]))
    assert len(windows) > 2 * language.GROUP
    direct = np.zeros((2, 2))
    for row, window in zip(windows.row, windows[:], strict=True):
        direct[row] += model.probabilities(window[None])[0]
    assert np.allclose(model.totals(windows, 2), direct, rtol=1e-4)


def test_memory_grows_by_few_bytes_per_byte_of_text():
    model, peaks = _model(), []
    for size in (1_000_000, 8_000_000):
        text = pa.array(["lang " * (size // 5)])
        tracemalloc.start()
        model.totals(language.TextWindows(text), 1)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] - peaks[0] < 10 * 7_000_000
