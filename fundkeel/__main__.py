from fundkeel.cli import main

main()
