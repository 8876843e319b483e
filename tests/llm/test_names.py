"""Test person name detection. All names and sentences are synthetic."""

import re
from itertools import product

import pytest

from hazecast.llm.name_spans import find_names
from hazecast.llm.person_names import GIVEN_NAMES

FEMALE = GIVEN_NAMES["Latin", "female"]
MALE = GIVEN_NAMES["Latin", "male"]

UNLISTED_NAMES = """
    Tobiah Okafor, Priya Venkat, Ingrid Halvorsen, Yusuf Demirci, Mei Tanabe, Kwame Boadu,
    Oksana Hrytsenko, Thiago Albuquerque, Noor Haddadi, Siobhan McAllery, Dario Fontanelli,
    Femke van Oosten, Wojciech Zielak, Amara Diallo-Roux, Ruairi O'Tierney, Владимир Ветров
"""
SENTENCE_TEMPLATES = [
    "{} said that the figures were wrong.",
    "The report was written by {} last spring.",
    "We had lunch with {} on Friday.",
    "Dear {}, your parcel is on its way.",
    "{} joined the board in 2019.",
    "According to {}, nothing has changed.",
    "It was {}'s idea.",
    "Please forward the invoice to {}.",
    "Kind regards,\n{}",
    "When {} came in, everybody stood up.",
    "Gestern hat {} den Vertrag unterschrieben.",
    "Nous avons parlé avec {} hier soir.",
    "El premio fue para {} este año.",
    "Patient: {}",
    "{} runs a bakery.",
]
SENTENCES_WITHOUT_NAMES = [
    "She moved to New Zealand in May.",
    "It is sold under the Apache License, Version 2.0.",
    "They live in Buenos Aires.",
    "He studied at Imperial College.",
    "The Supreme Court ruled on Monday.",
    "Getting Started With Distributed Query Engines",
    "Read our Privacy Policy first.",
    "THE SOFTWARE IS PROVIDED WITHOUT WARRANTY OF ANY KIND",
    "We flew from San Diego to Los Angeles.",
    "Das Rathaus der Stadt ist alt.",
    "Shares of Northwind Group rose.",
    "We visited Paris, France.",
    "Machine Learning is popular, and machine learning pays.",
    "However, Paul disagreed.",
    "Saint Louis Cardinals",
    "The parcel goes to Hong Kong.",
    "It runs on Apache Spark.",
    "They crossed the Golden Gate.",
    "Quick Start",
    "Our office is on Baker Street.",
]


def find_name_strings(text: str) -> set[str]:
    return {text[start:end] for start, end, _ in find_names(text)}


def test_recall_on_unlisted_names_and_false_positive_rate():
    names = [name.strip() for name in UNLISTED_NAMES.split(",")]
    assert not set(" ".join(names).split()) & set().union(*GIVEN_NAMES.values())
    exact_matches = [
        find_name_strings(template.format(name)) == set(name.split()) - {"van"}
        for name, template in product(names, SENTENCE_TEMPLATES)
    ]
    assert sum(exact_matches) >= 0.9 * len(exact_matches)
    assert sum(
        bool(find_name_strings(text)) for text in SENTENCES_WITHOUT_NAMES
    ) <= 0.1 * len(SENTENCES_WITHOUT_NAMES)


def test_ignores_very_long_run_of_capitalized_words():
    assert not find_name_strings("Lorem Ipsum Dolor " * 20_000)
