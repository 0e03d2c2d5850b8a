"""Text toxicity scoring with a small recurrent network."""
