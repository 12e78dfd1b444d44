"""Operators that turn a raw text corpus into language-model training data. See README.md in this folder."""

from plantlog.session import pickle_module_by_value

pickle_module_by_value(__name__)
