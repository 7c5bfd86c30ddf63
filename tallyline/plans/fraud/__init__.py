"""Card fraud: load swipes and scores, profile cards, keep a card lookup and score swipes."""
