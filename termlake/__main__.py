from termlake.cli import run

run()
