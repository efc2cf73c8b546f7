from riskwell.cli import main

main()
