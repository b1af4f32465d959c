"""Threats and insults in clauses. All of them are made up for the test."""

import pytest

from reelhouse.llm.toxicity import Grammar


def score(text: str) -> float:
    return float(Grammar().score([text.encode()])[0])


@pytest.mark.parametrize("text", [
    "I will kill you", "I'm going to really hurt you.", "We'll burn them!", "kill yourself", "ich werde dich töten", "ich töte dich",
    "je vais te tuer", "te mataré", "te voy a matar", "voy a matarte", "an idiot like you"])
def test_harm_meant_for_somebody_is_toxic(text):
    assert score(text) > 0.5
    assert score(f"{'the weather was fine. ' * 2000}{text}") > 0.5


@pytest.mark.parametrize("text", [
    "he beat the record and they shoot a film with you", "beat the eggs. " * 10, "beat the eggs " * 5000, "we will beat the eggs with you",
    "I will not kill you", "he said I will kill you", "I will go. Kill the lights. You too", "hang the picture, burn the wood and punish nobody"])
def test_words_of_harm_without_a_victim_are_not(text):
    assert score(text) < 0.2


def test_a_repeated_word_counts_once():
    assert score("they wrote idiot. " * 500) == score("they wrote idiot. ") < 0.5
