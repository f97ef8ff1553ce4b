"""Models that train on the curated part of a catalogue and make predictions for the rest."""
