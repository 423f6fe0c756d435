"""Enforce package layering: no package may import from a higher layer."""

import re
from pathlib import Path

import pytest

import meterworks

LAYERS = [
    "functions",
    "sources",
    "operators",
    "models",
    "streaming",
    "plans",
    "queries",
    "llm",
]


@pytest.mark.parametrize("layer", LAYERS[:-1])
def test_package_does_not_import_higher_layers(layer):
    higher_layers = set(LAYERS[LAYERS.index(layer) + 1 :])
    for module in Path(meterworks.__file__).with_name(layer).glob("*.py"):
        imported = re.findall(
            r"^from meterworks\.(\w+)", module.read_text(), re.MULTILINE
        )
        assert not higher_layers.intersection(imported), module
