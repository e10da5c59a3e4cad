"""Price prediction for game equipment from historical sales."""
